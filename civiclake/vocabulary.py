"""Field names, labels and limits of the service-request domain."""

# Columns of the request export and of the office directory, in file order.
REQUEST_FIELDS = (
    "request_id",
    "citizen_id",
    "office_id",
    "channel",
    "request_type",
    "category",
    "subcategory",
    "created_at",
    "closed_at",
    "status",
    "priority",
    "satisfaction_rating",
    "resolution_hours",
    "cost_soles",
    "department",
    "province",
    "district",
    "latitude",
    "longitude",
    "contact_email",
    "contact_phone",
)
OFFICE_FIELDS = (
    "office_id",
    "office_name",
    "categoria_principal",
    "telefono_contacto",
    "email_contacto",
)

# Map column that holds the values of columns outside the request schema, keyed by column name.
EXTRAS_COLUMN = "extras"

# Request fields by role.
REQUIRED_FIELDS = ("request_id", "office_id", "created_at", "status", "category")
LOCATION_FIELDS = ("department", "province", "district")
CATEGORICAL_FIELDS = (
    "channel",
    "request_type",
    "category",
    "subcategory",
    "status",
    "priority",
    *LOCATION_FIELDS,
)
TIME_FIELDS = ("created_at", "closed_at")
MEASURE_FIELDS = ("satisfaction_rating", "resolution_hours", "cost_soles")
NUMERIC_FIELDS = (*MEASURE_FIELDS, "latitude", "longitude")

# Names of the two datasets in quality reports.
REQUESTS_DATASET = "solicitudes"
OFFICES_DATASET = "oficinas"

# Strings that source systems use to represent null (case-sensitive).
NULL_TOKENS = ("", "NULL", "null", "NaN", "nan", "None", "none")

# Lowercase labels that reports treat as unknown, and the placeholder that replaces them.
BLANK_LABELS = ("", "nan", "none")
UNKNOWN = "desconocido"

# Statuses (open, in progress, closed, voided) and the fallback label for any other value.
OPEN_STATUSES = ("abierto", "en_proceso")
CLOSED = "cerrado"
VOIDED = "anulado"
FINISHED_STATUSES = (CLOSED, VOIDED)
STATUSES = (*OPEN_STATUSES, *FINISHED_STATUSES)
OTHER_STATUS = "otros"

# Valid intake channels, and the priorities that count as high.
CHANNELS = ("web", "presencial", "callcenter", "app", "email")
HIGH_PRIORITIES = ("alta", "critica")

# Known incorrect labels and their replacements.
STATUS_FIXES = {"cerrrado": "cerrado"}
OFFICE_CATEGORY_FIXES = {"desconocida": "otra"}

# Regular expressions that must match the entire value.
REQUEST_ID_PATTERN = r"REQ-[0-9]{4,}"
EMAIL_PATTERN = r"(?U)[^@\s]+@[^@\s]+\.[^@\s]+"

# Citizen phone numbers have exactly nine digits; office phone numbers have at least seven.
PHONE_DIGITS = 9
OFFICE_PHONE_MIN_DIGITS = 7

# Placeholder citizen ID for anonymous requests.
ANONYMOUS_CITIZEN = "CIU-00000000"

# Inclusive bounds for the rating scale and Peru's bounding box.
RATING_RANGE = (1.0, 5.0)
LATITUDE_RANGE = (-19.5, -0.5)
LONGITUDE_RANGE = (-82.5, -68.0)

# Service targets: hours allowed to resolve a request, and the minimum rating that counts as satisfied.
SLA_HOURS = 72.0
HIGH_RATING = 4.0

# Period label for all-time aggregate rows.
LIFETIME = "lifetime"

# Month display names for the dashboard.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
UNKNOWN_MONTH = "Desconocido"
