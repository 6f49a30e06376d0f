"""Declared schemas of the source tables and of the common record layouts, plus the
domain constants that the reconciliation rules depend on."""

from __future__ import annotations

# Source tables, as stored (Spark DDL). Reading with these schemas (not inferring) makes a type
# change in a source fail at the scan instead of deep inside a job.
SOURCE_SCHEMAS: dict[str, str] = {
    "unit_groups": ("id bigint, code string, type string"),
    "code_maps": ("map_name string, source_code string, target_code string"),
    "transplant_sites": ("site_name string, rr_code string"),
    "target_people": (
        "patient_id bigint, date_of_birth date, source_type string"
    ),
    "target_numbers": (
        "patient_id bigint, number_group_id int, number string, source_type string"
    ),
    "national_patients": (
        "rr_no bigint, nhs_no string, chi_no string, hsc_no string"
    ),
    "national_details": (
        "rr_no bigint, date_of_birth date, refused_number string"
    ),
    "feed_numbers": (
        "pid string, ukrdcid string, patientid string, organization string"
    ),
    "target_episodes": (
        "id string, patient_id bigint, source_group_id bigint, source_type string, "
        "from_date date, to_date date, modality bigint, "
        "created_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "target_episode_log": (
        "change_id bigint, run_at timestamp_ntz, action string, id string, patient_id bigint, "
        "source_group_id bigint, source_type string, from_date date, to_date date, modality bigint, "
        "created_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "feed_treatments": (
        "id string, pid string, healthcarefacilitycode string, "
        "fromtime timestamp_ntz, totime timestamp_ntz, admitreasoncode string, "
        "creation_date timestamp_ntz, update_date timestamp_ntz"
    ),
    "national_treatments": (
        "rr_no bigint, treatment_centre string, treatment_modality string, "
        "date_start timestamp_ntz, date_end timestamp_ntz"
    ),
    "target_transplants": (
        "id string, patient_id bigint, modality bigint, date date, date_of_failure date, "
        "source_group_id bigint, source_type string"
    ),
    "national_transplants": (
        "rr_no bigint, transplant_type string, transplant_date timestamp_ntz, "
        "ukt_fail_date timestamp_ntz, transplant_relationship string, "
        "transplant_sex string, transplant_unit string"
    ),
}

# The common episode layout that all three sources are brought into before they are
# combined. Identifiers and codes are text here, because feed and national codes that
# find no translation keep their original (non-numeric) value.
EPISODE_COLUMNS = [
    "id",
    "patient_id",
    "modality",
    "from_date",
    "to_date",
    "source_group_id",
    "source_type",
    "created_date",
    "modified_date",
]
EPISODE_SCHEMA = (
    "id string, patient_id string, modality string, from_date date, to_date date, "
    "source_group_id string, source_type string, "
    "created_date timestamp_ntz, modified_date timestamp_ntz"
)

# Columns of a stored episode, in the order of the stored table and of its log.
LOGGED_COLUMNS = [
    "id",
    "patient_id",
    "source_group_id",
    "source_type",
    "from_date",
    "to_date",
    "modality",
    "created_date",
    "modified_date",
]

TRANSPLANT_COLUMNS = [
    "id",
    "patient_id",
    "modality",
    "date",
    "date_of_failure",
    "source_group_id",
    "source_type",
]

# Source labels in increasing order of trust: the position is the rank, and the
# higher rank wins when sources disagree about one cluster.
SOURCE_PRIORITY = ["WAITLIST", "BATCH", "FEED", "TARGET", "NATIONAL"]

# Labels given to rows that come from the feed and from the national registry.
FEED_LABEL = "FEED"
NATIONAL_LABEL = "NATIONAL"

# Identifier kinds: target number group id and the crosswalk column it fills, in the
# order the national match tries them.
IDENTIFIER_KINDS = [(120, "nhs_no"), (121, "chi_no"), (122, "hsc_no")]

# Label of the rows that the target wrote itself, in people and number tables, and the
# feed organisation value that marks a number as the target's own patient id.
TARGET_LABEL = "TARGET"
TARGET_ORGANIZATION = "TARGET"

# Unit id that every transplant from the national registry is filed under.
NATIONAL_TRANSPLANT_GROUP = 200

# Days within which two ranges or two events are taken to describe the same fact.
DEFAULT_TOLERANCE_DAYS = 5

# Donor decision table for national transplants: (donor types, relationship codes,
# donor sex codes, target transplant modality). None means "any". The first matching
# rule wins; text compares exactly.
DONOR_RULES = [
    (["Live"], ["0"], None, 77),
    (["Live"], ["3", "4", "5", "6", "7", "8"], None, 21),
    (["Live"], ["2"], ["1"], 74),
    (["Live"], ["2"], ["2"], 75),
    (["Live"], ["9"], None, 23),
    (["Live"], ["10", "11", "12", "15", "16", "19"], None, 24),
    (["DCD", "DBD"], None, None, 20),
    (None, ["88", "99"], None, 99),
]
