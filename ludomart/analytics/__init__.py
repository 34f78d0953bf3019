"""Product analytics not covered by the marts. Each analysis takes typed events and returns a DataFrame."""
