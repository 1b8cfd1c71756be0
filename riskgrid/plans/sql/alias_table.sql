-- One category per alias (latest listing), with clashes and the overridden categories.
WITH w AS (SELECT alias, arg_max(category, listed_order) AS category, list_sort(list(DISTINCT category)) AS cats
           FROM offense_aliases GROUP BY alias)
SELECT alias, category, len(cats) > 1 AS clash, list_filter(cats, lambda c: c <> category) AS overridden
FROM w
