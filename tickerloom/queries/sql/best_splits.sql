WITH sides AS (
    SELECT ticker, feature, value, lead(value) OVER ascending AS next_value,
           sum(count(*)) OVER ascending AS n_left, sum(sum(residual)) OVER ascending AS left_sum,
           sum(count(*)) OVER whole AS n, sum(sum(residual)) OVER whole AS total
    FROM training_values
    GROUP BY ticker, feature, value
    WINDOW whole AS (PARTITION BY ticker, feature), ascending AS (whole ORDER BY value)
), leaders AS (
    SELECT ticker, feature, (value + next_value) / 2 AS threshold,
           left_sum ** 2 / (n_left + 1) + (total - left_sum) ** 2 / (n - n_left + 1)
               - total ** 2 / (n + 1) AS gain,
           n_left::BIGINT AS n_left, 0.1 * left_sum / (n_left + 1) AS left_value,
           0.1 * (total - left_sum) / (n - n_left + 1) AS right_value
    FROM sides
    WHERE next_value - value > 1e-9
    QUALIFY gain >= max(gain) OVER (PARTITION BY ticker, feature) - 1e-9
)
SELECT * FROM leaders
QUALIFY row_number() OVER (PARTITION BY ticker, feature ORDER BY threshold) = 1
