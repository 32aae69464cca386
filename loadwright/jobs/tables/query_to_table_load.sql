SELECT n_name AS nation, year(o_orderdate)::INT AS order_year, count(*) AS order_count,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS order_value
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
