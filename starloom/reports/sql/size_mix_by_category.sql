-- uses: sold_lines
SELECT
    category,
    date_trunc('quarter', order_date)::DATE AS order_quarter,
    sum(if(size ILIKE 'xs', quantity, 0))::BIGINT AS units_xs,
    sum(if(size ILIKE 's', quantity, 0))::BIGINT AS units_s,
    sum(if(size ILIKE 'm', quantity, 0))::BIGINT AS units_m,
    sum(if(size ILIKE 'l', quantity, 0))::BIGINT AS units_l,
    sum(if(size ILIKE 'xl', quantity, 0))::BIGINT AS units_xl,
    sum(if(size ILIKE 'xxl', quantity, 0))::BIGINT AS units_xxl,
    sum(if(size ILIKE '3xl', quantity, 0))::BIGINT AS units_3xl,
    sum(if(size ILIKE '4xl', quantity, 0))::BIGINT AS units_4xl,
    sum(if(size ILIKE 'free', quantity, 0))::BIGINT AS units_free,
    sum(if(lower(size) SIMILAR TO 'x?s|m|x{0,2}l|[34]xl|free', 0, quantity))::BIGINT AS units_other,
    sum(quantity)::BIGINT AS units_total
FROM sold_lines
GROUP BY ALL
