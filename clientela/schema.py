"""Column families of the customer snapshot and the labels used across the library.

The snapshot (``cartera``) carries four load columns (file, sheet row, cut date,
receipt time) followed by the 75 columns of the delivered workbook.  The lists
below name those workbook columns in table order; operators take column names
as arguments and default to these families.
"""

from __future__ import annotations

# Load columns added when a workbook row is ingested.
LOAD_COLUMNS = ["archivo", "fila", "fecha_corte", "recibido_en"]

# Profile columns of the workbook, in table order.
PROFILE_COLUMNS = [
    "id_cliente", "oficina", "antig", "edad", "totalpasta", "renta_final",
    "nivren", "gastos_tot", "fase", "tipcart",
]

# Money measures, in table order.
MEASURE_COLUMNS = [
    "margecomercialut", "credit", "revolving", "tothipo",
    "nominaimp", "rdom", "tpv", "impoped",
]

# Engagement scores in [0, 1], in table order.
SCORE_COLUMNS = [
    "sio_vinculacion", "sio_desvinculacion", "sio_ahorro", "sio_aldia",
    "sio_captacion", "sio_financiacion", "sio_mediospago",
    "sio_transaccionalidad", "sio_proteccion", "sio_noaccionable",
    "sio_accionabilidad",
]

# Household columns, in table order.
HOUSEHOLD_COLUMNS = [
    "jubilados", "entre18_45", "entre46_65", "tipofamilia", "menores18",
    "miembrosfamilia",
]

# The 40 product holding flags, in table order.
FLAG_COLUMNS = [
    "ind_cuentaexpansion", "ind_cuentaexpansionnegocios",
    "ind_cuentaexpansionpremium", "ind_cuentaexperiencia", "ind_cuentaprimera",
    "ind_cuentaproyeccion", "ind_cvautonomos", "ind_cvdirect", "ind_cvhabit",
    "ind_cvjove", "ind_cvjunior", "ind_cvmas", "ind_cvprestige", "ind_cvsenior",
    "ind_estalinv", "ind_estalvi", "ind_fi", "ind_fialtent", "ind_pp",
    "ind_ppassoci", "ind_ppemp", "ind_pprest", "ind_diposit", "ind_bonsestruc",
    "ind_cialp", "ind_gransel", "ind_rentvitindiv", "ind_renttempind",
    "ind_renttempcol", "ind_vrdafix", "ind_rfixaval", "ind_asvidaestgarcol",
    "ind_asvidaestulinkc", "ind_restorvrf", "ind_credf", "ind_credv",
    "ind_hipfix", "ind_hipmixt", "ind_hipoteca", "ind_hipvar",
]

WORKBOOK_COLUMNS = (
    PROFILE_COLUMNS + MEASURE_COLUMNS + SCORE_COLUMNS + HOUSEHOLD_COLUMNS + FLAG_COLUMNS
)
SNAPSHOT_COLUMNS = LOAD_COLUMNS + WORKBOOK_COLUMNS

# The account and card report covers the first 16 flags (positions 0 to 15).
ACCOUNT_FLAGS = FLAG_COLUMNS[:16]

# Investment products: ind_estalinv plus positions 16 to 30.
INVESTMENT_FLAGS = ["ind_estalinv"] + FLAG_COLUMNS[16:31]

# Flags that are not investment products (used as model features).
NON_INVESTMENT_FLAGS = [c for c in FLAG_COLUMNS if c not in INVESTMENT_FLAGS]

# Columns imputed with the cut's median before the sentinel rows are removed.
FIRST_MEDIAN_COLUMNS = ["fase"] + SCORE_COLUMNS
# Columns imputed with the cut's median after cleaning.
SECOND_MEDIAN_COLUMNS = ["renta_final", "edad"]

# Columns added by the enrichment, in the order they are added.
DERIVED_COLUMNS = [
    "num_prod_inversion", "tiene_inversion", "segmento_edad", "nivel_categoria",
    "siguiente_categoria", "umbral_siguiente_categoria", "gap_a_siguiente_categoria",
]

# Tenure value marking a record that is not a real customer.
TENURE_SENTINEL = 9999

# Age segments: right-closed bins with the lowest edge included, and their labels.
AGE_EDGES = [0, 30, 45, 65, 120]
AGE_LABELS = ["Joven (<=30)", "Adulto (31-45)", "Senior (46-65)", "Jubilado (65+)"]
YOUNG = AGE_LABELS[0]

# Wealth tiers from lowest to highest.
TIER_LABELS = ["Bronce", "Plata", "Oro", "Platino", "Black"]

# Label for missing household values.
UNKNOWN_LABEL = "Desconocido"

# Valid change-feed operations after normalisation.
OPERATIONS = ["ALTA", "MODIFICACION", "BAJA"]

# Model features for the young-customer investment propensity models.
PROPENSITY_FEATURES = (
    ["antig", "edad", "totalpasta", "renta_final", "nivren", "gastos_tot", "fase"]
    + MEASURE_COLUMNS + SCORE_COLUMNS + HOUSEHOLD_COLUMNS + NON_INVESTMENT_FLAGS
)
