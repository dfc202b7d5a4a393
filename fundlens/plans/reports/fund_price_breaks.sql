-- Equity prices that stand out, by fund: how many positions were reported outside
-- the range in which the instrument's reference price has ever moved.
WITH price_range AS (
    SELECT upper(trim(symbol)) AS instrument, min(price) AS lowest, max(price) AS highest
    FROM equity_prices
    GROUP BY ALL
)
SELECT fund_name,
       count(*) AS priced_positions,
       count_if(price NOT BETWEEN lowest AND highest) AS outside_range,
       max(greatest(price / highest, lowest / price)) AS furthest_ratio
FROM financial_data JOIN price_range ON instrument = upper(trim(symbol))
WHERE financial_type = 'Equities' AND price > 0 AND lowest > 0
GROUP BY fund_name
ORDER BY outside_range DESC, fund_name
