WITH parsed AS (
    SELECT id_list, [p::BIGINT FOR p IN split(coalesce(id_list, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS ids
    FROM (SELECT DISTINCT unnest([exclusions, extras]) AS id_list FROM order_lines)
), decoded AS (
    SELECT id_list, string_agg(topping_name, ', ' ORDER BY place) AS words
    FROM (SELECT id_list, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS place FROM parsed)
    JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL
)
SELECT order_lines.*,
    concat_ws(' - ', pizza_name,
        (SELECT 'Exclude ' || words FROM decoded WHERE id_list = exclusions),
        (SELECT 'Extra ' || words FROM decoded WHERE id_list = extras)) AS order_item
FROM order_lines JOIN pizza_names USING (pizza_id)
