WITH parsed AS (
    SELECT [p::BIGINT FOR p IN split(coalesce(exclusions, ''), ',') IF p SIMILAR TO ' *[0-9]{1,18} *'] AS ids
    FROM order_lines
), counted AS (
    SELECT topping_name, count(*) AS mentions
    FROM (SELECT unnest(ids) AS topping_id FROM parsed) JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL
)
SELECT first(topping_name ORDER BY mentions DESC, topping_name) AS most_common_exclusion FROM counted
