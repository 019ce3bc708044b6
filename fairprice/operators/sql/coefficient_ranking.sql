-- Registered coefficients ranked by absolute size within each model, with
-- the model's count of non-zero terms.
WITH terms AS (
    SELECT DISTINCT model_key, term, coefficient
    FROM model_registry
    WHERE term <> '__intercept__'
)
SELECT model_key, term, coefficient,
       CAST(row_number() OVER (PARTITION BY model_key ORDER BY abs(coefficient) DESC, term) AS INTEGER) AS rank,
       CAST(count(*) FILTER (WHERE coefficient <> 0) OVER (PARTITION BY model_key) AS INTEGER) AS nonzero
FROM terms
