WITH complete AS (
    SELECT * FROM (
        SELECT row_id, fund_id, year, spend_total, population, labour_force, employed, insured, pensioners_fund,
            pensioners_state, pensioners_total, mean_wage, beneficiaries, inflation, gdp_nominal
        FROM dated_rows
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT row_id, fund_id, year,
    spend_total - lag(spend_total) OVER fund AS d_spend_total,
    population - lag(population) OVER fund AS d_population,
    labour_force,
    employed - lag(employed) OVER fund AS d_employed,
    (insured - lag(insured) OVER fund)::DOUBLE AS d_insured,
    (pensioners_fund - lag(pensioners_fund) OVER fund)::DOUBLE AS d_pensioners_fund,
    (pensioners_state - lag(pensioners_state) OVER fund)::DOUBLE AS d_pensioners_state,
    (pensioners_total - lag(pensioners_total) OVER fund)::DOUBLE AS d_pensioners_total,
    (mean_wage - lag(mean_wage) OVER fund)::DOUBLE AS d_mean_wage,
    (beneficiaries - lag(beneficiaries) OVER fund)::DOUBLE AS d_beneficiaries,
    inflation - lag(inflation) OVER fund AS d_inflation,
    gdp_nominal - lag(gdp_nominal) OVER fund AS d_gdp_nominal
FROM complete
WINDOW fund AS (PARTITION BY fund_id ORDER BY year, row_id)
QUALIFY row_number() OVER fund > 1
