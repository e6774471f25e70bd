WITH cells AS (
    SELECT 'purchases' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'menu' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM menu) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'members' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM members) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deliveries' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'runners' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM runners) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'runner_ratings' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM runner_ratings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_names' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pizza_names) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_recipes' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pizza_recipes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pizza_toppings' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pizza_toppings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
