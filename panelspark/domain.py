"""Names of the measures that funds report, and the measure groups used by the analyses."""

# Demographic and economic drivers, mapped to their usual headers in workbooks and CSV files.
DRIVER_HEADERS = {
    "population": "População",
    "labour_force": "População_Ativa",
    "employed": "População_empregada",
    "insured": "Segurados",
    "pensioners_fund": "Pensionista_Fundo",
    "pensioners_state": "Pensionista_Estado",
    "pensioners_total": "Pensionistas_Total",
    "mean_wage": "Salario_Médio_Segurados",
    "cover_employed": "Taxa_cobertura_Pop_Empregada",
    "cover_resident": "Taxa_cobertura_Residente",
    "beneficiaries": "Beneficiários",
    "gdp_growth": "PIB",
    "inflation": "Inflação",
    "gdp_nominal": "PIB_Nominal",
}
DRIVERS = tuple(DRIVER_HEADERS)

# Sheet names of a complete workbook: the driver sheet, then one sheet per standard spending category.
DRIVER_SHEET = "TAXA_COBERTURA"
CATEGORIES = (
    "SDO",
    "Maternidade",
    "CMS",
    "ESTOMATOLOGIA",
    "FISIOTERAPIA",
    "EXAMES_CLINICOS",
    "AMED",
    "PROTESE",
    "SDU",
    "TRANSPORTE",
    "EXTERNO",
    "OUTRA_DESPESA",
)
CATEGORY_TO_COLUMN = {
    category.lower(): f"spend_{category.lower()}" for category in CATEGORIES
}
CATEGORY_COLUMNS = tuple(CATEGORY_TO_COLUMN.values())

TOTAL = "spend_total"
EXPLANATORY_MEASURES = (*DRIVERS, *CATEGORY_COLUMNS)
MEASURES = (*EXPLANATORY_MEASURES, TOTAL)

# Candidate regressors for the spending regression.
CANDIDATE_DRIVERS = tuple(
    name
    for name in DRIVERS
    if name not in ("cover_employed", "cover_resident", "gdp_growth")
)
# Drivers used in the reduced regression and the forecasts.
KEY_DRIVERS = ("insured", "employed", "pensioners_fund")
# Input features of the predictive models.
MODEL_FEATURES = ("population", "gdp_growth", "inflation", "insured")
# Headcounts of the population covered by a fund.
COVERED_POPULATION = ("insured", "beneficiaries", "pensioners_fund", "pensioners_state")
# Measures shown in histograms and the correlation matrix.
MAIN_MEASURES = (
    "labour_force",
    "beneficiaries",
    "gdp_nominal",
    "inflation",
    "pensioners_fund",
    "pensioners_state",
    "mean_wage",
    "insured",
    TOTAL,
)
# Measures shown as trend lines.
TREND_MEASURES = (TOTAL, *CATEGORY_COLUMNS, "insured", "beneficiaries")

# The statistics service's indicator code for GDP in current dollars, and its published year range.
GDP_INDICATOR = "EC.GDP.CUR"
GDP_FIRST_YEAR = 2010
GDP_LAST_YEAR = 2025

# Default period for jobs that filter by year: 2005 onwards, excluding 2020 and 2021.
SELECTED_YEARS = (*range(2005, 2020), *range(2022, 2026))
