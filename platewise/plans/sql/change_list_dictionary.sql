WITH uses AS (
    SELECT id_list, count(*) FILTER (role = 'exclusions') AS as_exclusions,
        count(*) FILTER (role = 'extras') AS as_extras
    FROM (UNPIVOT order_lines ON exclusions, extras INTO NAME role VALUE id_list)
    GROUP BY ALL
), parsed AS (
    SELECT id_list, [p::BIGINT FOR p IN split(coalesce(id_list, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS ids
    FROM uses
), decoded AS (
    SELECT id_list, string_agg(topping_name, ', ' ORDER BY place) AS topping_names
    FROM (SELECT id_list, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS place FROM parsed)
    JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL
)
SELECT id_list, topping_names, as_exclusions, as_extras FROM uses LEFT JOIN decoded USING (id_list)
