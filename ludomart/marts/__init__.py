"""The fifteen dashboard tables.

A mart is a function that takes typed ``events``, the ``users`` table and a scope and returns a DataFrame. Marts
pre-aggregate events per user before joining the user table. This avoids join skew from a hot user's
raw rows and allows distinct users to be counted with a plain ``count``.
"""
