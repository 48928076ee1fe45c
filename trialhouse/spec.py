"""Declared source tables: columns, types, keys, references, lengths and defaults.

One ``TableSpec`` per source table of the clinical-trial database.  The spec is
the single place that drives schema declaration on read, the Silver conform
step, upsert keys, constraint checks and default filling.

Identifiers are ``bigint`` throughout; ``string`` columns carry the declared
``varchar(n)`` length of the source as ``length``.  A column default of
``NOW`` means "the time of the load".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOW = object()  # default "current time of the load" (source: CURRENT_TIMESTAMP)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a type name such as ``bigint`` or ``decimal(10,4)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    length: int | None = None
    not_null: bool = False
    default: object = None


@dataclass(frozen=True)
class Reference:
    """A declared foreign key ``column -> parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    references: tuple[Reference, ...] = ()
    unique: tuple[str, ...] = ()
    load_type: str = "incremental"
    watermark_column: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Declared schema; nullable everywhere because Parquet enforces nothing."""
        return T.StructType([T.StructField(c.name, spark_type(c.type), True) for c in self.columns])

    @property
    def landing_schema(self) -> T.StructType:
        """Schema of an incremental landing: ``batch_id`` then the source columns."""
        return T.StructType([T.StructField("batch_id", T.LongType(), True), *self.schema.fields])

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def string_lengths(self) -> dict[str, int]:
        return {c.name: c.length for c in self.columns if c.length is not None}

    @property
    def defaults(self) -> dict[str, object]:
        return {c.name: c.default for c in self.columns if c.default is not None}

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _id(name: str, not_null: bool = True) -> Column:
    return Column(name, "bigint", not_null=not_null)


def _s(name: str, length: int, not_null: bool = False, default: object = None) -> Column:
    return Column(name, "string", length, not_null, default)


def _c(name: str, type_: str, default: object = None) -> Column:
    return Column(name, type_, default=default)


def _ref(column: str, parent: str, parent_column: str | None = None) -> Reference:
    return Reference(column, parent, parent_column or column)


_CREATED = _c("created_at", "timestamp_ntz", NOW)
_UPDATED = _c("updated_at", "timestamp_ntz", NOW)


ADVERSE_EVENTS = TableSpec(
    "adverse_events", "ae_id",
    (
        _id("ae_id"), _id("patient_id"), _id("visit_id"), _id("enrollment_id"),
        _id("reporter_investigator_id"),
        _s("ae_term", 300), _s("meddra_pt_code", 20), _s("severity", 30),
        _c("ctcae_grade", "int"), _c("onset_date", "date"), _c("resolution_date", "date"),
        _s("outcome", 50), _c("is_serious", "boolean", False), _s("sae_category", 100),
        _s("causality", 50), _s("action_taken", 100), _c("is_expected", "boolean", True),
        _CREATED, _UPDATED,
    ),
    (
        _ref("patient_id", "patients"), _ref("visit_id", "clinical_visits"),
        _ref("enrollment_id", "enrollments"),
        _ref("reporter_investigator_id", "investigators", "investigator_id"),
    ),
    watermark_column="updated_at",
)

CLINICAL_STUDIES = TableSpec(
    "clinical_studies", "study_id",
    (
        _id("study_id"), _s("study_code", 20, not_null=True), _s("study_title", 500, not_null=True),
        _s("therapeutic_area", 100), _s("phase", 10), _s("sponsor_name", 200),
        _s("status", 50, default="Active"), _c("start_date", "date"), _c("end_date", "date"),
        _c("target_enrollment", "int"), _c("actual_enrollment", "int", 0),
        _s("primary_endpoint", 500), _s("blinding_type", 50), _s("randomization_ratio", 20),
        _s("irb_approval_number", 100), _CREATED, _UPDATED,
    ),
    unique=("study_code",),
    watermark_column="updated_at",
)

CLINICAL_VISITS = TableSpec(
    "clinical_visits", "visit_id",
    (
        _id("visit_id"), _id("enrollment_id"), _id("investigator_id"),
        _c("visit_number", "int"), _s("visit_name", 100), _s("visit_type", 50, default="Scheduled"),
        _c("scheduled_date", "date"), _c("actual_visit_date", "date"),
        _c("visit_window_start", "date"), _c("visit_window_end", "date"),
        _s("visit_status", 30, default="Completed"), _s("notes", 1000), _CREATED, _UPDATED,
    ),
    (_ref("enrollment_id", "enrollments"), _ref("investigator_id", "investigators")),
    watermark_column="updated_at",
)

CONCOMITANT_MEDICATIONS = TableSpec(
    "concomitant_medications", "conmed_id",
    (
        _id("conmed_id"), _id("patient_id"), _id("enrollment_id"), _id("medication_id", False),
        _s("drug_name_verbatim", 200), _s("dose", 100), _s("frequency", 50), _s("route", 50),
        _s("indication", 300), _c("start_date", "date"), _c("end_date", "date"),
        _c("is_ongoing", "boolean", True), _CREATED,
    ),
    (
        _ref("patient_id", "patients"), _ref("enrollment_id", "enrollments"),
        _ref("medication_id", "medications"),
    ),
    watermark_column="created_at",
)

DROPOUTS = TableSpec(
    "dropouts", "dropout_id",
    (
        _id("dropout_id"), _id("patient_id"), _id("enrollment_id"),
        _c("withdrawal_date", "date"), _s("withdrawal_reason", 100),
        _s("withdrawal_reason_detail", 500), _id("last_visit_id", False),
        _c("was_replaced", "boolean", False), _c("lost_to_followup", "boolean", False),
        _c("death_flag", "boolean", False), _CREATED,
    ),
    (
        _ref("patient_id", "patients"), _ref("enrollment_id", "enrollments"),
        _ref("last_visit_id", "clinical_visits", "visit_id"),
    ),
    watermark_column="created_at",
)

DRUG_ADMINISTRATION = TableSpec(
    "drug_administration", "administration_id",
    (
        _id("administration_id"), _id("visit_id"), _id("patient_id"), _id("enrollment_id"),
        _id("medication_id"), _c("planned_dose", "decimal(10,4)"), _c("actual_dose", "decimal(10,4)"),
        _s("dose_unit", 30), _s("dose_modification_reason", 300),
        _c("administration_datetime", "timestamp_ntz"), _c("infusion_duration_mins", "int"),
        _s("administered_by", 150), _s("lot_number", 50), _CREATED,
    ),
    (
        _ref("visit_id", "clinical_visits"), _ref("patient_id", "patients"),
        _ref("enrollment_id", "enrollments"), _ref("medication_id", "medications"),
    ),
    watermark_column="created_at",
)

ENROLLMENTS = TableSpec(
    "enrollments", "enrollment_id",
    (
        _id("enrollment_id"), _id("patient_id"), _id("study_id"), _id("arm_id"), _id("site_id"),
        _id("investigator_id"), _c("enrollment_date", "date"), _c("randomization_date", "date"),
        _s("randomization_number", 30), _c("screening_date", "date"),
        _c("eligibility_confirmed", "boolean", True), _s("consent_version", 20),
        _s("status", 30, default="Active"), _CREATED, _UPDATED,
    ),
    (
        _ref("patient_id", "patients"), _ref("study_id", "clinical_studies"),
        _ref("arm_id", "study_arms"), _ref("site_id", "research_sites"),
        _ref("investigator_id", "investigators"),
    ),
    watermark_column="updated_at",
)

INVESTIGATORS = TableSpec(
    "investigators", "investigator_id",
    (
        _id("investigator_id"), _id("site_id"), _s("first_name", 100, not_null=True),
        _s("last_name", 100, not_null=True), _s("email", 150), _s("phone", 30),
        _s("role", 50, default="Principal Investigator"), _s("license_number", 100),
        _s("specialty", 100), _c("cv_version_date", "date"), _c("gcp_certification_date", "date"),
        _c("gcp_expiry_date", "date"), _s("status", 30, default="Active"), _CREATED, _UPDATED,
    ),
    (_ref("site_id", "research_sites"),),
    watermark_column="updated_at",
)

LAB_RESULTS = TableSpec(
    "lab_results", "lab_result_id",
    (
        _id("lab_result_id"), _id("visit_id"), _id("patient_id"), _s("lab_test_name", 150),
        _s("lab_test_code", 50), _c("result_value", "decimal(10,4)"), _s("result_unit", 50),
        _c("normal_range_low", "decimal(10,4)"), _c("normal_range_high", "decimal(10,4)"),
        _c("is_abnormal", "boolean", False), _c("toxicity_grade", "int"), _s("lab_panel", 100),
        _c("collection_datetime", "timestamp_ntz"), _c("result_datetime", "timestamp_ntz"),
        _s("lab_vendor", 100), _CREATED,
    ),
    (_ref("visit_id", "clinical_visits"), _ref("patient_id", "patients")),
    watermark_column="created_at",
)

MEDICAL_HISTORY = TableSpec(
    "medical_history", "history_id",
    (
        _id("history_id"), _id("patient_id"), _s("condition_name", 300), _s("icd10_code", 20),
        _c("onset_year", "int"), _c("resolution_year", "int"), _c("is_ongoing", "boolean", True),
        _s("severity", 30), _s("treatment", 300), _s("notes", 500),
        _c("recorded_at", "timestamp_ntz", NOW),
    ),
    (_ref("patient_id", "patients"),),
    watermark_column="recorded_at",
)

MEDICATIONS = TableSpec(
    "medications", "medication_id",
    (
        _id("medication_id"), _s("drug_name", 200, not_null=True), _s("brand_name", 200),
        _s("drug_code", 50), _s("drug_class", 150), _s("route_of_admin", 50),
        _s("formulation", 100), _s("strength_unit", 30), _s("manufacturer", 200),
        _c("is_investigational", "boolean", False), _CREATED,
    ),
    watermark_column="created_at",
)

PATIENTS = TableSpec(
    "patients", "patient_id",
    (
        _id("patient_id"), _s("patient_code", 30, not_null=True), _id("site_id"),
        _c("date_of_birth", "date"), _s("gender", 10), _s("race", 50), _s("ethnicity", 50),
        _c("weight_kg", "decimal(5,2)"), _c("height_cm", "decimal(5,2)"), _c("bmi", "decimal(4,2)"),
        _s("smoking_status", 30), _CREATED, _UPDATED, _c("is_deleted", "boolean", False),
    ),
    (_ref("site_id", "research_sites"),),
    unique=("patient_code",),
    watermark_column="updated_at",
)

PROTOCOL_DEVIATIONS = TableSpec(
    "protocol_deviations", "deviation_id",
    (
        _id("deviation_id"), _id("patient_id"), _id("enrollment_id"), _id("visit_id", False),
        _id("reported_by_investigator_id"), _s("deviation_category", 100),
        _s("deviation_description", 1000), _s("protocol_section", 100),
        _c("deviation_date", "date"), _s("impact_on_patient", 300), _s("corrective_action", 500),
        _c("is_major", "boolean", False), _c("reported_to_irb", "boolean", False), _CREATED,
    ),
    (
        _ref("patient_id", "patients"), _ref("enrollment_id", "enrollments"),
        _ref("visit_id", "clinical_visits"),
        _ref("reported_by_investigator_id", "investigators", "investigator_id"),
    ),
    watermark_column="created_at",
)

QUESTIONNAIRES = TableSpec(
    "questionnaires", "questionnaire_id",
    (
        _id("questionnaire_id"), _id("patient_id"), _id("visit_id"), _s("instrument_name", 100),
        _s("instrument_version", 20), _c("administration_date", "date"), _c("ecog_score", "int"),
        _c("global_health_score", "decimal(5,2)"), _c("physical_functioning", "decimal(5,2)"),
        _c("emotional_functioning", "decimal(5,2)"), _c("fatigue_score", "decimal(5,2)"),
        _c("pain_score", "decimal(5,2)"), _s("completed_by", 30, default="Patient"), _CREATED,
    ),
    (_ref("patient_id", "patients"), _ref("visit_id", "clinical_visits")),
    watermark_column="created_at",
)

RESEARCH_SITES = TableSpec(
    "research_sites", "site_id",
    (
        _id("site_id"), _s("site_code", 20, not_null=True), _s("site_name", 200, not_null=True),
        _s("country", 100), _s("city", 100), _s("site_type", 50), _s("contact_name", 150),
        _s("contact_email", 150), _s("contact_phone", 30), _c("activation_date", "date"),
        _s("status", 30, default="Active"), _c("max_patient_capacity", "int", 50), _CREATED, _UPDATED,
    ),
    unique=("site_code",),
    watermark_column="updated_at",
)

STUDY_ARMS = TableSpec(
    "study_arms", "arm_id",
    (
        _id("arm_id"), _id("study_id"), _s("arm_name", 100, not_null=True), _s("arm_code", 20),
        _s("description", 500), _s("arm_type", 50), _c("planned_subjects", "int"),
    ),
    (_ref("study_id", "clinical_studies"),),
    load_type="full_reload",
)

STUDY_SITES = TableSpec(
    "study_sites", "study_site_id",
    (
        _id("study_site_id"), _id("study_id"), _id("site_id"), _id("principal_investigator_id"),
        _c("site_activation_date", "date"), _c("site_close_date", "date"),
        _c("enrolled_count", "int", 0), _s("status", 30, default="Enrolling"),
    ),
    (
        _ref("study_id", "clinical_studies"), _ref("site_id", "research_sites"),
        _ref("principal_investigator_id", "investigators", "investigator_id"),
    ),
    load_type="full_reload",
)

VITAL_SIGNS = TableSpec(
    "vital_signs", "vital_id",
    (
        _id("vital_id"), _id("visit_id"), _id("patient_id"),
        _c("measurement_datetime", "timestamp_ntz"), _c("systolic_bp", "int"),
        _c("diastolic_bp", "int"), _c("heart_rate", "int"), _c("temperature_celsius", "decimal(4,2)"),
        _c("respiratory_rate", "int"), _c("oxygen_saturation", "decimal(5,2)"),
        _c("weight_kg", "decimal(5,2)"), _s("notes", 500), _CREATED,
    ),
    (_ref("visit_id", "clinical_visits"), _ref("patient_id", "patients")),
    watermark_column="created_at",
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        ADVERSE_EVENTS, CLINICAL_STUDIES, CLINICAL_VISITS, CONCOMITANT_MEDICATIONS, DROPOUTS,
        DRUG_ADMINISTRATION, ENROLLMENTS, INVESTIGATORS, LAB_RESULTS, MEDICAL_HISTORY,
        MEDICATIONS, PATIENTS, PROTOCOL_DEVIATIONS, QUESTIONNAIRES, RESEARCH_SITES, STUDY_ARMS,
        STUDY_SITES, VITAL_SIGNS,
    )
}

# The source tables a clinical extract delivers, in name order.
EXTRACT_TABLES = (
    "adverse_events", "clinical_studies", "clinical_visits", "enrollments", "investigators",
    "lab_results", "patients", "research_sites", "study_arms",
)

# Incremental landings: file name -> source table they land rows for.
LANDINGS = {"patient_batches": "patients", "enrollment_batches": "enrollments"}
FACT_LANDINGS = {"visit_batches": "clinical_visits", "lab_batches": "lab_results",
                 "adverse_event_batches": "adverse_events"}

# The load control table, one row per source table.
CONTROL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("primary_key_column", T.StringType(), True),
    T.StructField("load_type", T.StringType(), True),
    T.StructField("watermark_column", T.StringType(), True),
    T.StructField("last_watermark", T.TimestampNTZType(), True),
    T.StructField("is_active", T.BooleanType(), True),
])
CONTROL_NOT_NULL = ("table_name", "primary_key_column", "load_type", "is_active")

# Serving widths that are narrower than the source column they expose.
SERVING_WIDTHS = (
    ("clinical_studies", "study_title", 200),
    ("clinical_studies", "therapeutic_area", 50),
    ("lab_results", "lab_test_name", 100),
    ("adverse_events", "ae_term", 200),
    ("clinical_visits", "notes", 500),
)


def spec(name: str) -> TableSpec:
    return SPECS[name]
