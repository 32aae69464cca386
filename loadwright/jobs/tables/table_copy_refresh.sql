SELECT l_orderkey, l_linenumber, l_shipdate, l_suppkey, l_partkey, l_returnflag, l_linestatus, l_quantity,
       l_extendedprice, l_discount, l_tax, NULL::VARCHAR AS load_note
FROM lineitem
