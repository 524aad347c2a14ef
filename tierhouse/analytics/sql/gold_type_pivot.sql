SELECT country, state,
    count(*) FILTER (brewery_type = 'micro') AS n_micro,
    count(*) FILTER (brewery_type = 'brewpub') AS n_brewpub,
    count(*) FILTER (brewery_type = 'planning') AS n_planning,
    count(*) FILTER (brewery_type = 'regional') AS n_regional,
    count(*) FILTER (brewery_type = 'closed') AS n_closed,
    count(*) FILTER (brewery_type = 'contract') AS n_contract,
    count(*) FILTER (brewery_type = 'taproom') AS n_taproom,
    count(*) FILTER (brewery_type = 'nano') AS n_nano,
    count(*) FILTER (brewery_type = 'large') AS n_large,
    count(*) FILTER (brewery_type = 'bar') AS n_bar,
    count(brewery_type) - n_micro - n_brewpub - n_planning - n_regional - n_closed - n_contract
        - n_taproom - n_nano - n_large - n_bar AS n_other,
    count(*) FILTER (brewery_type IS NULL) AS n_unknown,
    count(*) AS total
FROM brewery_silver
GROUP BY country, state
