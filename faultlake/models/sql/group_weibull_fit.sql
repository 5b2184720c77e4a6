WITH RECURSIVE spells AS (
    SELECT group_name, is_completed, max(spell_hours) OVER whole AS longest,
        spell_hours / longest AS t
    FROM $uptime_spells
    WINDOW whole AS (PARTITION BY group_name)
    QUALIFY count(*) FILTER (is_completed) OVER whole >= 10
        AND count(DISTINCT spell_hours) FILTER (is_completed) OVER whole > 1
), bisection (group_name, beta, stride) AS (
    SELECT DISTINCT group_name, 1::DOUBLE, 16::DOUBLE FROM spells
    UNION ALL
    SELECT group_name,
        beta * exp(stride * sign(1 / beta + avg(ln(t)) FILTER (is_completed)
            - sum(pow(t, beta) * ln(t)) / sum(pow(t, beta)))),
        stride / 2
    FROM bisection JOIN spells USING (group_name)
    WHERE stride > 1e-12
    GROUP BY group_name, beta, stride
)
SELECT group_name, count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (NOT is_completed) AS censored, beta,
    longest * pow(sum(pow(t, beta)) / completed, 1 / beta) AS eta_hours
FROM bisection JOIN spells USING (group_name)
WHERE stride <= 1e-12
GROUP BY group_name, beta, longest
