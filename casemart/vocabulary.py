"""Names and constants of the notification data model.

The raw files carry Portuguese column names and values; they are kept as
they are, because dashboards and users refer to them.
"""

from __future__ import annotations

import datetime as _dt

# The twelve raw columns the jobs use, in their canonical spelling.
DATE_COL = "DataNotificacao"
TOWN_COL = "Municipio"
AGE_COL = "IdadeNaDataNotificacao"
SEX_COL = "Sexo"
CLASS_COL = "Classificacao"
OUTCOME_COL = "Evolucao"
COMORBIDITY_COLS = (
    "ComorbidadeCardio",
    "ComorbidadeDiabetes",
    "ComorbidadeObesidade",
    "ComorbidadePulmao",
    "ComorbidadeTabagismo",
    "ComorbidadeRenal",
)
USED_COLS = (DATE_COL, TOWN_COL, AGE_COL, SEX_COL, CLASS_COL, OUTCOME_COL) + COMORBIDITY_COLS

# Raw columns that only the search for repeated cases uses.
REGISTERED_COL = "DataCadastro"
DISTRICT_COL = "Bairro"

# Delivery bookkeeping columns of the raw tables.
LINE_COL = "linha"
FILE_COL = "arquivo"
RECEIVED_COL = "recebido_em"

# Comorbidity columns of the warehouse and their display labels, in the
# order of COMORBIDITY_COLS.
COMORBIDITY_DIM_COLS = ("cardio", "diabetes", "obesidade", "pulmao", "tabagismo", "renal")
COMORBIDITY_LABELS = ("Cardiovascular", "Diabetes", "Obesidade", "Pulmonar", "Tabagismo", "Renal")

# Values with a meaning.
UNKNOWN = "DESCONHECIDO"
CONFIRMED = "Confirmados"
COVID_DEATH = "Óbito pelo COVID-19"  # composed capital O with acute
YES = "Sim"
NO = "Não"
UNPARSED_MONTH = "NaT"
MALE = "M"
FEMALE = "F"

# Text that the original CSV reader treats as a missing value (the default
# missing-value markers of pandas.read_csv).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Age bands: lower edges and labels; the last band is open above 80 for the
# warehouse and closed at 120 on the flat path.
AGE_BAND_EDGES = (0, 10, 20, 30, 40, 50, 60, 70, 80)
AGE_BAND_LABELS = ("0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+")
FLAT_AGE_LIMIT = 120

# The calendar the warehouse covers, both ends included.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# The row cap of the original loads ("first n lines of the file").
DEFAULT_ROW_CAP = 500_000

# Warehouse tables.
STAGING = "stg_microdados"
DIM_TIME = "dim_tempo"
DIM_LOCATION = "dim_localidade"
DIM_PROFILE = "dim_perfil_paciente"
DIM_COMORBIDITY = "dim_comorbidade"
FACT = "fato_notificacao_covid"
DIMENSIONS = (DIM_TIME, DIM_LOCATION, DIM_PROFILE, DIM_COMORBIDITY)
TABLES = (DIM_TIME, DIM_LOCATION, DIM_PROFILE, DIM_COMORBIDITY, STAGING, FACT)

# Declared text lengths of the staging table; other staged columns allow 50.
STAGING_LENGTHS = {TOWN_COL: 150, CLASS_COL: 150, OUTCOME_COL: 150}
DEFAULT_TEXT_LENGTH = 50
TOWN_LENGTH = 150
