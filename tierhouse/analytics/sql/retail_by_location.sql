SELECT r_name AS country, n_name AS state, c_mktsegment AS segment, l_returnflag AS flag,
    count(*) AS "count"
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
