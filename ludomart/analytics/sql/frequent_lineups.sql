-- Lists every subset of every team.
WITH RECURSIVE fought AS (SELECT team, won FROM {{started_battles}} WHERE won IS NOT NULL AND team <> []),
subsets(team, won, heroines) AS (
    SELECT team, won, [unnest(team)] FROM fought
    UNION ALL
    SELECT team, won, list_append(heroines, member)
    FROM (SELECT *, unnest(team) AS member FROM subsets)
    WHERE member > heroines[-1]
), counted AS (
    SELECT heroines, count(*) AS battles, count(*) FILTER (won) AS wins,
           count(*) / (SELECT count(*) FROM fought) AS support
    FROM subsets
    GROUP BY heroines
    HAVING count(*) * 500 >= (SELECT count(*) FROM fought)
)
SELECT lineup.*, lineup.support / product(single.support) AS lift
FROM counted lineup
JOIN counted single ON len(single.heroines) = 1 AND list_has_all(lineup.heroines, single.heroines)
GROUP BY lineup.heroines, lineup.battles, lineup.wins, lineup.support
