-- Equity positions alone, for finding the best fund without its bonds and cash.
SELECT fund_name, month, market_value, realised_p_l
FROM financial_data
WHERE financial_type = 'Equities'
