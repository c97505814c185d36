SELECT o_orderkey, o_custkey, nullif(o_orderstatus, '') AS o_orderstatus, o_totalprice, o_orderdate, nullif(o_orderpriority, '') AS o_orderpriority
FROM orders
