WITH levels AS (
  SELECT sku, update_time, max(inventory_quantity) AS level FROM stock_snapshots
  WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT d.sku, d.demand, d.drawn_at, greatest(l.level, 0) AS level, l.level IS NULL AS unknown
  FROM demand_draws d ASOF LEFT JOIN levels l ON d.sku = l.sku AND d.drawn_at >= l.update_time WHERE d.demand IS NOT NULL
)
SELECT sku, date_trunc('month', drawn_at) AS month, count(*) AS draws, sum(demand)::BIGINT AS units_demanded,
       count(*) FILTER (unknown) AS draws_unknown, count(*) FILTER (NOT unknown AND demand > level) AS draws_unmet,
       coalesce(sum(demand - level) FILTER (NOT unknown AND demand > level), 0)::BIGINT AS units_unmet
FROM placed GROUP BY ALL
