WITH span AS (SELECT min(t_dat::DATE) AS first, max(t_dat::DATE) AS last FROM transactions_train),
priced AS (
    SELECT article_id, sales_channel_id AS channel, t_dat::DATE AS day, price,
           row_number() OVER same AS k, count(*) OVER (PARTITION BY article_id, sales_channel_id, t_dat::DATE) AS n
    FROM transactions_train WHERE price IS NOT NULL AND NOT isnan(price)
    WINDOW same AS (PARTITION BY article_id, sales_channel_id, t_dat::DATE ORDER BY price)),
selling AS (
    SELECT article_id, channel, day, price,
           lag(price) OVER (PARTITION BY article_id, channel ORDER BY day) AS before
    FROM priced WHERE k = (n + 1) // 2),
drops AS (
    SELECT * FROM selling, span
    WHERE price < before AND price::VARCHAR::DECIMAL(38,12) <= 0.9 * before::VARCHAR::DECIMAL(37,12)
      AND day - 28 >= first AND day + 27 <= last)
SELECT d.article_id, d.channel, d.day AS markdown_date, d.before AS price_before, d.price AS price_after,
       count(*) FILTER (t.t_dat::DATE < d.day) AS items_before, count(*) FILTER (t.t_dat::DATE >= d.day) AS items_after
FROM drops d JOIN transactions_train t
  ON t.article_id = d.article_id AND t.sales_channel_id = d.channel AND t.t_dat::DATE BETWEEN d.day - 28 AND d.day + 27
GROUP BY ALL
