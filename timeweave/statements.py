"""The results of the jobs stated in plain SQL (DuckDB dialect), for checking the
DataFrame jobs against an independent engine over the same source tables.

The statements take the direct route a reviewer would write by hand: row-level
windows over whole keys and ``ROW_NUMBER`` picks, rather than the distinct-range
collapse and aggregate picks the DataFrame jobs use to stay fast on skewed keys. Each
constant is named for what it computes; ``ALL`` maps query names to the statements.
"""

from __future__ import annotations

LABELS = "('WAITLIST', 'BATCH', 'FEED', 'TARGET', 'NATIONAL')"
EPISODE_COLS = "id, patient_id, modality, from_date, to_date, source_group_id, source_type, created_date, modified_date"


def _rank(label: str) -> str:
    return (
        f"CASE {label} WHEN 'WAITLIST' THEN 0 WHEN 'BATCH' THEN 1 WHEN 'FEED' THEN 2 "
        f"WHEN 'TARGET' THEN 3 WHEN 'NATIONAL' THEN 4 END"
    )


def _asc_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


MODALITY_CODE_LOOKUP = """
SELECT source_code AS registry_code, min(target_code) AS equiv_modality
FROM code_maps
WHERE map_name = 'modality' AND source_code IS NOT NULL AND target_code IS NOT NULL
GROUP BY source_code
"""

SATELLITE_LOOKUP = """
SELECT source_code AS satellite_code, min(target_code) AS main_unit_code
FROM code_maps
WHERE map_name = 'satellite' AND source_code IS NOT NULL AND target_code IS NOT NULL
GROUP BY source_code
"""

UNIT_ID_LOOKUP = "SELECT code, min(id) AS id FROM unit_groups WHERE code IS NOT NULL GROUP BY code"

HOSPITAL_ID_LOOKUP = (
    "SELECT code, min(id) AS id FROM unit_groups WHERE code IS NOT NULL AND type = 'HOSPITAL' GROUP BY code"
)

SPREAD_IDENTIFIERS = """
SELECT n.patient_id, p.date_of_birth,
  CASE WHEN n.number_group_id = 120 THEN n.number END AS nhs_no,
  CASE WHEN n.number_group_id = 121 THEN n.number END AS chi_no,
  CASE WHEN n.number_group_id = 122 THEN n.number END AS hsc_no
FROM target_numbers n JOIN target_people p ON n.patient_id = p.patient_id
WHERE n.source_type = 'TARGET' AND n.number_group_id IN (120, 121, 122) AND p.source_type = 'TARGET'
"""

LINK_FEED_BY_TARGET_ID = """
SELECT DISTINCT p.patient_id, f.ukrdcid AS feed_id
FROM (SELECT DISTINCT patient_id FROM target_people) p
LEFT JOIN (SELECT patientid, ukrdcid FROM feed_numbers WHERE organization = 'TARGET') f
  ON CAST(p.patient_id AS VARCHAR) = f.patientid
"""

# Identity rows before the national match: spread numbers with their feed links.
_LINKED = f"""
spread AS ({SPREAD_IDENTIFIERS}),
linked AS (
  SELECT CAST(s.patient_id AS VARCHAR) AS target_id, s.date_of_birth, s.nhs_no, s.chi_no, s.hsc_no,
         f.ukrdcid AS feed_id
  FROM spread s
  LEFT JOIN (SELECT patientid, ukrdcid FROM feed_numbers WHERE organization = 'TARGET') f
    ON CAST(s.patient_id AS VARCHAR) = f.patientid
)"""

# Each identity row holds one number, so "the registration whose column of the same
# kind equals it" is one OR-join.
_CROSSWALK = f"""{_LINKED},
crosswalk AS (
  SELECT DISTINCT l.target_id, l.date_of_birth, l.nhs_no, l.chi_no, l.hsc_no, l.feed_id, np.rr_no AS national_id
  FROM linked l LEFT JOIN national_patients np
    ON l.nhs_no = np.nhs_no OR l.chi_no = np.chi_no OR l.hsc_no = np.hsc_no
)"""

IDENTITY_CROSSWALK = f"WITH {_CROSSWALK} SELECT * FROM crosswalk"

WATERFALL_NATIONAL_MATCH = f"""
WITH {_LINKED},
by_nhs AS (SELECT l.*, np.rr_no AS national_id FROM linked l JOIN national_patients np ON l.nhs_no = np.nhs_no),
by_chi AS (
  SELECT l.*, np.rr_no AS national_id FROM linked l JOIN national_patients np ON l.chi_no = np.chi_no
  WHERE NOT EXISTS (SELECT 1 FROM national_patients x WHERE x.nhs_no = l.nhs_no)
),
by_hsc AS (
  SELECT l.*, np.rr_no AS national_id FROM linked l JOIN national_patients np ON l.hsc_no = np.hsc_no
  WHERE NOT EXISTS (SELECT 1 FROM national_patients x WHERE x.nhs_no = l.nhs_no)
    AND NOT EXISTS (SELECT 1 FROM national_patients x WHERE x.chi_no = l.chi_no)
),
none AS (
  SELECT l.*, CAST(NULL AS BIGINT) AS national_id FROM linked l
  WHERE NOT EXISTS (SELECT 1 FROM national_patients x
                    WHERE x.nhs_no = l.nhs_no OR x.chi_no = l.chi_no OR x.hsc_no = l.hsc_no)
)
SELECT * FROM by_nhs UNION ALL SELECT * FROM by_chi UNION ALL SELECT * FROM by_hsc UNION ALL SELECT * FROM none
"""

NATIONAL_IDENTIFIER_LOOKUP = f"""
WITH spread AS ({SPREAD_IDENTIFIERS})
SELECT rr_no AS national_id, nhs_no AS identifier FROM national_patients
WHERE nhs_no IN (SELECT nhs_no FROM spread WHERE nhs_no IS NOT NULL)
"""

COHORT_SCAN = f"""
WITH {_CROSSWALK}
SELECT * FROM national_treatments
WHERE rr_no IN (SELECT national_id FROM crosswalk WHERE national_id IS NOT NULL)
"""

MULTI_KEY_SCAN = f"""
WITH {_CROSSWALK}
SELECT np.*, 'nhs_no' AS matched_on FROM national_patients np
  WHERE nhs_no IN (SELECT nhs_no FROM crosswalk WHERE nhs_no IS NOT NULL)
UNION ALL
SELECT np.*, 'chi_no' FROM national_patients np
  WHERE chi_no IN (SELECT chi_no FROM crosswalk WHERE chi_no IS NOT NULL)
UNION ALL
SELECT np.*, 'hsc_no' FROM national_patients np
  WHERE hsc_no IN (SELECT hsc_no FROM crosswalk WHERE hsc_no IS NOT NULL)
"""

IDENTIFIER_CONFLICTS = f"""
WITH {_CROSSWALK}
SELECT 'target' AS side, target_id AS value, count(DISTINCT national_id) + count(DISTINCT feed_id) AS linked
FROM crosswalk GROUP BY target_id
HAVING count(DISTINCT national_id) >= 2 OR count(DISTINCT feed_id) >= 2
UNION ALL
SELECT 'national', CAST(national_id AS VARCHAR), count(DISTINCT target_id) FROM crosswalk
WHERE national_id IS NOT NULL GROUP BY national_id HAVING count(DISTINCT target_id) >= 2
UNION ALL
SELECT 'feed', feed_id, count(DISTINCT target_id) FROM crosswalk
WHERE feed_id IS NOT NULL GROUP BY feed_id HAVING count(DISTINCT target_id) >= 2
"""

UNLINKED_NATIONAL_PEOPLE = f"""
WITH {_CROSSWALK},
tr AS (SELECT rr_no, count(*) AS n FROM national_treatments GROUP BY rr_no),
tx AS (SELECT rr_no, count(*) AS n FROM national_transplants GROUP BY rr_no),
ids AS (SELECT rr_no FROM tr UNION SELECT rr_no FROM tx)
SELECT ids.rr_no AS national_id, coalesce(tr.n, 0) AS treatments, coalesce(tx.n, 0) AS transplants
FROM ids LEFT JOIN tr ON ids.rr_no = tr.rr_no LEFT JOIN tx ON ids.rr_no = tx.rr_no
WHERE ids.rr_no NOT IN (SELECT national_id FROM crosswalk WHERE national_id IS NOT NULL)
"""

EXTRACT_TARGET_EPISODES = f"""
SELECT id, CAST(patient_id AS VARCHAR) AS patient_id, CAST(modality AS VARCHAR) AS modality, from_date, to_date,
  CAST(source_group_id AS VARCHAR) AS source_group_id, source_type, created_date, modified_date
FROM target_episodes WHERE from_date IS NOT NULL AND source_type IN {LABELS}
"""

_FEED_EXTRACT = f"""
feed_person AS (SELECT pid, min(ukrdcid) AS feed_id FROM feed_numbers WHERE ukrdcid IS NOT NULL GROUP BY pid),
feed_extract AS (
  SELECT t.id, p.feed_id, t.healthcarefacilitycode AS unit_code, t.admitreasoncode AS modality_code,
    CAST(t.fromtime AS DATE) AS from_date, CAST(t.totime AS DATE) AS to_date,
    t.creation_date AS created_date, t.update_date AS modified_date
  FROM feed_treatments t JOIN feed_person p ON t.pid = p.pid
  WHERE p.feed_id IN (SELECT feed_id FROM crosswalk WHERE feed_id IS NOT NULL)
    AND t.fromtime IS NOT NULL AND t.admitreasoncode IS NOT NULL
)"""

_NATIONAL_EXTRACT = """
national_extract AS (
  SELECT CAST(NULL AS VARCHAR) AS id, rr_no AS national_id, treatment_centre AS unit_code,
    treatment_modality AS modality_code, CAST(date_start AS DATE) AS from_date, CAST(date_end AS DATE) AS to_date,
    CAST(NULL AS TIMESTAMP) AS created_date, CAST(NULL AS TIMESTAMP) AS modified_date
  FROM national_treatments
  WHERE rr_no IN (SELECT national_id FROM crosswalk WHERE national_id IS NOT NULL)
    AND date_start IS NOT NULL AND treatment_modality IS NOT NULL
)"""

EXTRACT_FEED_EPISODES = f"WITH {_CROSSWALK}, {_FEED_EXTRACT} SELECT * FROM feed_extract"
EXTRACT_NATIONAL_EPISODES = f"WITH {_CROSSWALK}, {_NATIONAL_EXTRACT} SELECT * FROM national_extract"

EXTRACT_TARGET_TRANSPLANTS = f"""
SELECT * FROM target_transplants WHERE patient_id IS NOT NULL AND source_type IN {LABELS}
"""

_NATIONAL_TRANSPLANT_EXTRACT = """
transplant_extract AS (
  SELECT t.rr_no AS national_id, t.transplant_type AS donor_type, CAST(t.transplant_date AS DATE) AS date,
    CAST(t.ukt_fail_date AS DATE) AS date_of_failure, t.transplant_relationship AS relationship,
    t.transplant_sex AS sex, s.rr_code AS unit_code
  FROM national_transplants t JOIN transplant_sites s ON t.transplant_unit = s.site_name
  WHERE t.rr_no IN (SELECT national_id FROM crosswalk WHERE national_id IS NOT NULL)
)"""

EXTRACT_NATIONAL_TRANSPLANTS = f"WITH {_CROSSWALK}, {_NATIONAL_TRANSPLANT_EXTRACT} SELECT * FROM transplant_extract"


def _record(columns: str) -> str:
    names = [c.strip() for c in columns.split(",")]
    keys = ", ".join(f"'{c}'" for c in names)
    values = ", ".join(f"CAST({c} AS VARCHAR)" for c in names)
    return f"MAP([{keys}], [{values}])"


_TARGET_EPISODE_FIELDS = (
    "id, patient_id, source_group_id, source_type, from_date, to_date, modality, created_date, modified_date"
)
_FEED_TREATMENT_FIELDS = (
    "id, pid, healthcarefacilitycode, fromtime, totime, admitreasoncode, creation_date, update_date, feed_id"
)
_NATIONAL_TREATMENT_FIELDS = "rr_no, treatment_centre, treatment_modality, date_start, date_end"
_TARGET_TRANSPLANT_FIELDS = "id, patient_id, modality, date, date_of_failure, source_group_id, source_type"

QUARANTINE_REJECTED_ROWS = f"""
WITH {_CROSSWALK},
feed_person AS (SELECT pid, min(ukrdcid) AS feed_id FROM feed_numbers WHERE ukrdcid IS NOT NULL GROUP BY pid),
feed_rows AS (
  SELECT t.*, p.feed_id FROM feed_treatments t JOIN feed_person p ON t.pid = p.pid
  WHERE p.feed_id IN (SELECT feed_id FROM crosswalk WHERE feed_id IS NOT NULL)
)
SELECT 'target_episodes' AS source_table,
  CASE WHEN from_date IS NULL THEN 'start_null' ELSE 'label_unknown' END AS reason,
  {_record(_TARGET_EPISODE_FIELDS)} AS record
FROM target_episodes WHERE from_date IS NULL OR source_type IS NULL OR source_type NOT IN {LABELS}
UNION ALL
SELECT 'feed_treatments', 'start_null', {_record(_FEED_TREATMENT_FIELDS)}
FROM feed_rows WHERE fromtime IS NULL
UNION ALL
SELECT 'national_treatments', 'start_null', {_record(_NATIONAL_TREATMENT_FIELDS)}
FROM national_treatments
WHERE date_start IS NULL AND rr_no IN (SELECT national_id FROM crosswalk WHERE national_id IS NOT NULL)
UNION ALL
SELECT 'target_transplants', CASE WHEN patient_id IS NULL THEN 'patient_null' ELSE 'label_unknown' END,
  {_record(_TARGET_TRANSPLANT_FIELDS)}
FROM target_transplants WHERE patient_id IS NULL OR source_type IS NULL OR source_type NOT IN {LABELS}
"""


def _donor(t: str, r: str, s: str) -> str:
    return f"""CASE
  WHEN {t} = 'Live' AND {r} = '0' THEN 77
  WHEN {t} = 'Live' AND {r} IN ('3', '4', '5', '6', '7', '8') THEN 21
  WHEN {t} = 'Live' AND {r} = '2' AND {s} = '1' THEN 74
  WHEN {t} = 'Live' AND {r} = '2' AND {s} = '2' THEN 75
  WHEN {t} = 'Live' AND {r} = '9' THEN 23
  WHEN {t} = 'Live' AND {r} IN ('10', '11', '12', '15', '16', '19') THEN 24
  WHEN {t} IN ('DCD', 'DBD') THEN 20
  WHEN {r} IN ('88', '99') THEN 99
END"""


DONOR_MODALITY = f"""
SELECT rr_no, transplant_date,
  CAST({_donor('transplant_type', 'transplant_relationship', 'transplant_sex')} AS BIGINT) AS modality
FROM national_transplants
"""

SOURCE_RANK = f"""
SELECT 'target_episodes' AS table_name, id, source_type, {_rank('source_type')} AS rank FROM target_episodes
UNION ALL
SELECT 'target_transplants', id, source_type, {_rank('source_type')} FROM target_transplants
"""

PATIENT_LAST_TREATMENT_END = """
SELECT patient_id, modality, min(from_date) AS first_start,
  CASE WHEN count(*) = count(to_date) THEN max(to_date) END AS last_end,
  count(*) > count(to_date) AS open, count(*) AS episodes
FROM target_episodes GROUP BY patient_id, modality
"""

LATE_FEED_ARRIVALS = """
SELECT id, pid, CAST(fromtime AS DATE) AS from_date, CAST(creation_date AS DATE) AS created,
  CAST(CAST(creation_date AS DATE) - CAST(fromtime AS DATE) AS INTEGER) AS lag
FROM feed_treatments
WHERE fromtime IS NOT NULL AND CAST(creation_date AS DATE) - CAST(fromtime AS DATE) > 365
"""

_LOOKUPS = f"""
codes AS ({MODALITY_CODE_LOOKUP}),
sats AS ({SATELLITE_LOOKUP}),
units AS ({UNIT_ID_LOOKUP})"""

RECODE_UNIT_CHAIN = f"""
WITH {_LOOKUPS},
used AS (
  SELECT healthcarefacilitycode AS code FROM feed_treatments WHERE healthcarefacilitycode IS NOT NULL
  UNION SELECT treatment_centre FROM national_treatments WHERE treatment_centre IS NOT NULL
),
main AS (
  SELECT u.code, CASE WHEN s.satellite_code IS NOT NULL THEN s.main_unit_code ELSE u.code END AS main_code
  FROM used u LEFT JOIN sats s ON u.code = s.satellite_code
)
SELECT m.code, m.main_code, un.id AS unit_id, un.id IS NOT NULL AS resolved
FROM main m LEFT JOIN units un ON m.main_code = un.code
"""

UNMAPPED_CODES = f"""
WITH chain AS ({RECODE_UNIT_CHAIN}), codes AS ({MODALITY_CODE_LOOKUP}),
modality AS (
  SELECT admitreasoncode AS code FROM feed_treatments UNION ALL SELECT treatment_modality FROM national_treatments
),
unit AS (
  SELECT healthcarefacilitycode AS code FROM feed_treatments UNION ALL SELECT treatment_centre FROM national_treatments
)
SELECT 'modality' AS kind, code, count(*) AS rows FROM modality
WHERE code IS NULL OR code NOT IN (SELECT registry_code FROM codes) GROUP BY code
UNION ALL
SELECT 'unit', code, count(*) FROM unit
WHERE code IS NULL OR code NOT IN (SELECT code FROM chain WHERE resolved) GROUP BY code
UNION ALL
SELECT 'site', transplant_unit, count(*) FROM national_transplants
WHERE transplant_unit IS NULL OR transplant_unit NOT IN (SELECT site_name FROM transplant_sites WHERE site_name IS NOT NULL)
GROUP BY transplant_unit
"""


def _violations(table: str, rules: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations, "
        f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM {table}"
        for rule, cond in rules
    )


_LABEL_BAD = f"(source_type IS NULL OR source_type NOT IN {LABELS})"

VALIDATE_SOURCES = "\nUNION ALL\n".join([
    _violations("target_episodes", [
        ("start_not_null", "from_date IS NULL"),
        ("modality_not_null", "modality IS NULL"),
        ("patient_not_null", "patient_id IS NULL"),
        ("label_allowed", _LABEL_BAD),
        ("end_not_before_start", "to_date < from_date"),
    ]),
    _violations("feed_treatments", [
        ("start_not_null", "fromtime IS NULL"),
        ("patient_not_null", "pid IS NULL"),
        ("end_not_before_start", "CAST(totime AS DATE) < CAST(fromtime AS DATE)"),
    ]),
    _violations("national_treatments", [
        ("start_not_null", "date_start IS NULL"),
        ("patient_not_null", "rr_no IS NULL"),
        ("end_not_before_start", "CAST(date_end AS DATE) < CAST(date_start AS DATE)"),
    ]),
    _violations("target_transplants", [
        ("modality_not_null", "modality IS NULL"),
        ("patient_not_null", "patient_id IS NULL"),
        ("label_allowed", _LABEL_BAD),
    ]),
    _violations("national_transplants", [("patient_not_null", "rr_no IS NULL")]),
])


def _harmonized(extract: str, by: str, label: str) -> str:
    return f"""
  SELECT CAST(NULL AS VARCHAR) AS id, pl.target_id AS patient_id, c.equiv_modality AS modality, e.from_date, e.to_date,
    CASE WHEN un.id IS NOT NULL THEN CAST(un.id AS VARCHAR)
         ELSE CASE WHEN s.satellite_code IS NOT NULL THEN s.main_unit_code ELSE e.unit_code END END AS source_group_id,
    '{label}' AS source_type, e.created_date, e.modified_date
  FROM {extract} e
  LEFT JOIN (SELECT {by}, min(target_id) AS target_id FROM crosswalk WHERE {by} IS NOT NULL GROUP BY {by}) pl
    ON e.{by} = pl.{by}
  LEFT JOIN codes c ON e.modality_code = c.registry_code
  LEFT JOIN sats s ON e.unit_code = s.satellite_code
  LEFT JOIN units un ON (CASE WHEN s.satellite_code IS NOT NULL THEN s.main_unit_code ELSE e.unit_code END) = un.code"""


_HARMONIZED = f"""{_CROSSWALK}, {_LOOKUPS}, {_FEED_EXTRACT}, {_NATIONAL_EXTRACT},
feed_harmonized AS ({_harmonized('feed_extract', 'feed_id', 'FEED')}),
national_harmonized AS ({_harmonized('national_extract', 'national_id', 'NATIONAL')})"""

HARMONIZE_FEED_EPISODES = f"WITH {_HARMONIZED} SELECT * FROM feed_harmonized"
HARMONIZE_NATIONAL_EPISODES = f"WITH {_HARMONIZED} SELECT * FROM national_harmonized"


def _near(f: str, t: str, pf: str, pt: str, n: int) -> str:
    return (
        f"(({pf} <= {f} AND {f} <= {pt}) OR ({pf} <= {t} AND {t} <= {pt}) OR abs({t} - {pf}) <= {n} "
        f"OR abs({f} - {pt}) <= {n} OR abs({f} - {pf}) <= {n} OR abs({t} - {pt}) <= {n})"
    )


def _clustered(rel: str, keys: str, tie: str, days: int, name: str) -> str:
    """CTEs ``{name}_o`` .. ``{name}`` adding rn, pf, pt, near and group_id to ``rel``."""
    part = f"PARTITION BY {keys}"
    order1 = f"from_date ASC NULLS FIRST, to_date DESC NULLS FIRST, {_asc_last(tie)}"
    return f"""
{name}_o AS (
  SELECT *, row_number() OVER ({part} ORDER BY {order1}) AS rn,
         lag(from_date) OVER ({part} ORDER BY {order1}) AS pf
  FROM {rel}
),
{name}_p AS (
  SELECT *, coalesce(
      last_value(to_date IGNORE NULLS) OVER ({part} ORDER BY to_date ASC NULLS LAST, rn
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
      lead(to_date) OVER ({part} ORDER BY to_date ASC NULLS LAST, rn)) AS pt
  FROM {name}_o
),
{name}_f AS (
  SELECT *, {_near('from_date', 'to_date', 'pf', 'pt', days)} AS near FROM {name}_p
),
{name} AS (
  SELECT *, sum(CASE WHEN rn = 1 OR near THEN 0 ELSE 1 END)
              OVER ({part} ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_id
  FROM {name}_f
)"""


_TARGET_RANGES = "stored AS (SELECT id, patient_id, modality, from_date, to_date FROM target_episodes)"

CLUSTER_RANGES = f"""
WITH {_TARGET_RANGES}, {_clustered('stored', 'patient_id, modality', 'id', 5, 'c')}
SELECT id, patient_id, modality, from_date, to_date, CAST(group_id AS BIGINT) AS group_id FROM c
"""

EPISODE_NEIGHBOUR_FLAGS = f"""
WITH {_TARGET_RANGES}, {_clustered('stored', 'patient_id, modality', 'id', 5, 'c')}
SELECT id, pf AS prev_from, pt AS prev_to, near FROM c
"""

CLUSTER_RANGES_TEXTBOOK = """
WITH r AS (
  SELECT id, patient_id, modality, from_date, to_date,
    max(coalesce(to_date, DATE '9999-12-31')) OVER (
      PARTITION BY patient_id, modality ORDER BY from_date, to_date DESC NULLS FIRST, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM target_episodes WHERE from_date IS NOT NULL
)
SELECT id, patient_id, modality,
  CAST(sum(CASE WHEN reach IS NOT NULL AND from_date - reach > 5 THEN 1 ELSE 0 END) OVER (
    PARTITION BY patient_id, modality ORDER BY from_date, to_date DESC NULLS FIRST, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS group_id
FROM r
"""


def _merged(rel: str, keys: str, days: int, name: str) -> str:
    """CTEs ending in ``{name}``: one envelope row per cluster of ``rel``."""
    touched = "greatest(created_date, modified_date)"
    pick_order = f"({touched}) IS NULL DESC, {touched} DESC NULLS LAST, {_asc_last(EPISODE_COLS)}"
    return f"""{_clustered(rel, keys, EPISODE_COLS, days, name + '_c')},
{name}_w AS (
  SELECT *, row_number() OVER (PARTITION BY {keys}, group_id ORDER BY {pick_order}) AS pick,
    min(from_date) OVER (PARTITION BY {keys}, group_id) AS env_from,
    CASE WHEN count(*) OVER (PARTITION BY {keys}, group_id) = count(to_date) OVER (PARTITION BY {keys}, group_id)
         THEN max(to_date) OVER (PARTITION BY {keys}, group_id) END AS env_to
  FROM {name}_c
),
{name} AS (
  SELECT CAST(NULL AS VARCHAR) AS id, patient_id, modality, env_from AS from_date, env_to AS to_date,
    source_group_id, source_type, created_date, modified_date
  FROM {name}_w WHERE pick = 1
)"""


_MERGED = f"""{_HARMONIZED},
{_merged('feed_harmonized', 'patient_id, modality', 5, 'feed_merged')},
{_merged('national_harmonized', 'patient_id, modality', 5, 'national_merged')}"""

MERGE_FEED_EPISODES = f"WITH {_MERGED} SELECT * FROM feed_merged"
MERGE_NATIONAL_EPISODES = f"WITH {_MERGED} SELECT * FROM national_merged"

MERGE_ACROSS_MODALITIES = f"""
WITH target_extract AS ({EXTRACT_TARGET_EPISODES}), {_merged('target_extract', 'patient_id', 15, 'across')}
SELECT * FROM across
"""

_SURVIVOR_ORDER = (
    "rank DESC NULLS LAST, touched IS NULL DESC, touched DESC NULLS LAST, from_date DESC NULLS LAST, "
    + _asc_last("id, patient_id, modality, to_date, source_group_id, source_type, created_date, modified_date")
)

_COMBINED = f"""{_MERGED},
target_extract AS ({EXTRACT_TARGET_EPISODES}),
stacked AS (
  SELECT {EPISODE_COLS} FROM target_extract
  UNION ALL SELECT {EPISODE_COLS} FROM feed_merged
  UNION ALL SELECT {EPISODE_COLS} FROM national_merged
),
ranked AS (
  SELECT *, greatest(created_date, modified_date) AS touched, {_rank('source_type')} AS rank FROM stacked
),
{_clustered('ranked', 'patient_id, modality', 'rank, ' + EPISODE_COLS, 5, 'combined')},
survivor_pick AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, modality, group_id ORDER BY {_SURVIVOR_ORDER}) AS pick,
    first_value(id IGNORE NULLS) OVER (PARTITION BY patient_id, modality, group_id ORDER BY {_SURVIVOR_ORDER}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS carried_id
  FROM combined
),
survivors AS (
  SELECT carried_id AS id, patient_id, modality, from_date, to_date, source_group_id, source_type,
    created_date, modified_date, group_id
  FROM survivor_pick WHERE pick = 1
)"""

COMBINE_EPISODE_SOURCES = f"""
WITH {_COMBINED}
SELECT {EPISODE_COLS}, touched, CAST(rank AS INTEGER) AS rank, CAST(group_id AS BIGINT) AS group_id FROM combined
"""

EPISODE_SURVIVORS = f"WITH {_COMBINED} SELECT {EPISODE_COLS} FROM survivors"

_CHANGED = " OR ".join(
    f"(s.{c} IS NOT NULL AND o.{c} IS NOT NULL AND s.{c} <> o.{c})"
    for c in ["patient_id", "modality", "from_date", "to_date", "source_group_id", "source_type", "created_date", "modified_date"]
)

_CHANGES = f"""{_COMBINED},
changes AS (
  SELECT 'insert' AS action, {EPISODE_COLS} FROM survivors WHERE id IS NULL
  UNION ALL
  SELECT 'update', s.id, s.patient_id, s.modality, s.from_date, s.to_date, s.source_group_id, s.source_type,
    o.created_date, s.modified_date
  FROM survivors s JOIN target_extract o ON s.id = o.id
  WHERE {_CHANGED}
)"""

EPISODE_CHANGES = f"WITH {_CHANGES} SELECT * FROM changes"

SOURCE_AGREEMENT = f"""
WITH {_COMBINED},
flags AS (
  SELECT bool_or(id IS NOT NULL) AS has_target,
    bool_or(id IS NULL AND source_type = 'FEED') AS has_feed,
    bool_or(id IS NULL AND source_type = 'NATIONAL') AS has_national
  FROM combined GROUP BY patient_id, modality, group_id
)
SELECT has_target, has_feed, has_national, count(*) AS clusters FROM flags GROUP BY ALL
"""

DUPLICATE_STORED_EPISODES = f"""
WITH {_COMBINED},
counted AS (
  SELECT c.*, count(id) OVER (PARTITION BY patient_id, modality, group_id) AS ids FROM combined c
)
SELECT c.id, c.patient_id, c.modality, CAST(c.group_id AS BIGINT) AS group_id, c.id = s.id AS kept
FROM counted c JOIN survivors s
  ON c.patient_id = s.patient_id AND c.modality IS NOT DISTINCT FROM s.modality AND c.group_id = s.group_id
WHERE c.id IS NOT NULL AND c.ids >= 2
"""

STORED_EPISODE_UPDATES_DIFF = f"""
WITH {_CHANGES},
u AS (
  SELECT c.id, c.patient_id, c.modality, c.from_date, c.to_date, c.source_group_id, c.source_type, c.modified_date,
    o.patient_id AS o_patient_id, o.modality AS o_modality, o.from_date AS o_from_date, o.to_date AS o_to_date,
    o.source_group_id AS o_source_group_id, o.source_type AS o_source_type, o.modified_date AS o_modified_date
  FROM changes c JOIN target_extract o ON c.id = o.id WHERE c.action = 'update'
)
""" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, CAST(o_{c} AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value "
    f"FROM u WHERE {c} IS NOT NULL AND o_{c} IS NOT NULL AND {c} <> o_{c}"
    for c in ["patient_id", "modality", "from_date", "to_date", "source_group_id", "source_type", "modified_date"]
)

MODALITY_TRANSITIONS = f"""
WITH {_COMBINED},
ordered AS (
  SELECT patient_id, modality,
    LEAD(modality) OVER (PARTITION BY patient_id ORDER BY from_date, to_date NULLS LAST, modality) AS to_modality
  FROM survivors
  WHERE patient_id IS NOT NULL AND modality IS NOT NULL AND from_date IS NOT NULL
)
SELECT modality AS from_modality, to_modality, count(*) AS transitions, count(DISTINCT patient_id) AS patients
FROM ordered WHERE to_modality IS NOT NULL AND to_modality <> modality
GROUP BY modality, to_modality
"""

MODALITY_CENSUS = f"""
WITH {_COMBINED},
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2000-01-01', DATE '2026-06-02', INTERVAL 1 MONTH) t(m))
SELECT m.month, s.modality, count(DISTINCT s.patient_id) AS patients
FROM months m JOIN survivors s
  ON s.from_date <= m.month AND (s.to_date IS NULL OR s.to_date >= m.month)
WHERE s.modality IS NOT NULL
GROUP BY m.month, s.modality
"""

TIME_ON_MODALITY = f"""
WITH {_COMBINED},
days AS (
  SELECT s.patient_id, s.modality, CAST(d AS DATE) AS day
  FROM survivors s,
    LATERAL (SELECT d FROM range(s.from_date, least(coalesce(s.to_date, DATE '2026-06-30'), DATE '2026-06-30')
                                  + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
  WHERE s.from_date <= least(coalesce(s.to_date, DATE '2026-06-30'), DATE '2026-06-30')
),
keys AS (SELECT DISTINCT patient_id, modality FROM survivors)
SELECT k.patient_id, k.modality, count(DISTINCT d.day) AS days
FROM keys k LEFT JOIN days d ON k.patient_id = d.patient_id AND k.modality IS NOT DISTINCT FROM d.modality
GROUP BY k.patient_id, k.modality
"""

TIMELINE_GAPS = f"""
WITH {_COMBINED},
r AS (
  SELECT patient_id, from_date, coalesce(to_date, DATE '9999-12-31') AS end_date FROM survivors
  WHERE from_date <= coalesce(to_date, DATE '9999-12-31')
  UNION ALL
  SELECT patient_id, min(from_date), min(from_date) FROM survivors GROUP BY patient_id
  UNION ALL
  SELECT patient_id, max(from_date), max(from_date) FROM survivors GROUP BY patient_id
),
reach AS (
  SELECT patient_id, from_date,
    max(end_date) OVER (PARTITION BY patient_id ORDER BY from_date, end_date DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
  FROM r
)
SELECT patient_id, CAST(covered_to + INTERVAL 1 DAY AS DATE) AS gap_start,
  CAST(from_date - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(from_date - covered_to - 1 AS INTEGER) AS days
FROM reach WHERE covered_to IS NOT NULL AND from_date - covered_to - 1 >= 30
"""

FILL_AUDIT_TIMES = f"""
WITH {_CHANGES}
SELECT action, id, patient_id, modality, from_date, to_date, source_group_id, source_type,
  coalesce(created_date, TIMESTAMP '2026-07-01 00:00:00') AS created_date,
  coalesce(modified_date, TIMESTAMP '2026-07-01 00:00:00') AS modified_date
FROM changes
"""

_LOGGED = "id, patient_id, source_group_id, source_type, from_date, to_date, modality, created_date, modified_date"

EPISODE_HISTORY_AS_OF = f"""
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_at DESC, change_id DESC) AS pick
  FROM target_episode_log WHERE run_at < TIMESTAMP '2020-07-01'
)
SELECT {_LOGGED}, CAST(row_number() OVER (PARTITION BY patient_id
    ORDER BY from_date ASC NULLS LAST, to_date ASC NULLS LAST, id) AS INTEGER) AS position
FROM last WHERE pick = 1 AND action <> 'delete'
"""

UNDO_EPISODE_RUN = f"""
WITH run AS (SELECT max(run_at) AS undone_at FROM target_episode_log),
present AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_at DESC, change_id DESC) AS pick FROM target_episode_log
),
before AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_at DESC, change_id DESC) AS pick
  FROM target_episode_log WHERE run_at < (SELECT undone_at FROM run)
)
SELECT {_LOGGED}, false AS undone FROM present
WHERE pick = 1 AND action <> 'delete' AND run_at < (SELECT undone_at FROM run)
UNION ALL
SELECT {_LOGGED}, true FROM before
WHERE pick = 1 AND action <> 'delete' AND id IN (SELECT id FROM target_episode_log WHERE run_at = (SELECT undone_at FROM run))
"""

# Transplants --------------------------------------------------------------------------

_TRANSPLANT_HARMONIZED = f"""{_CROSSWALK}, {_NATIONAL_TRANSPLANT_EXTRACT},
hospitals AS ({HOSPITAL_ID_LOOKUP}),
transplant_harmonized AS (
  SELECT CAST(NULL AS VARCHAR) AS id, pl.target_id AS patient_id,
    CAST({_donor('e.donor_type', 'e.relationship', 'e.sex')} AS BIGINT) AS modality,
    e.date, e.date_of_failure, CAST(200 AS BIGINT) AS source_group_id, h.id AS transplant_group_id,
    'NATIONAL' AS source_type
  FROM transplant_extract e
  LEFT JOIN (SELECT national_id, min(CAST(target_id AS BIGINT)) AS target_id FROM crosswalk
             WHERE national_id IS NOT NULL GROUP BY national_id) pl ON e.national_id = pl.national_id
  LEFT JOIN hospitals h ON e.unit_code = h.code
)"""

HARMONIZE_NATIONAL_TRANSPLANTS = f"WITH {_TRANSPLANT_HARMONIZED} SELECT * FROM transplant_harmonized"


def _chained(rel: str, tie: str, name: str) -> str:
    order = f"date ASC NULLS LAST, {_asc_last(tie)}"
    return f"""
{name}_o AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, modality ORDER BY {order}) AS rn,
    lag(date) OVER (PARTITION BY patient_id, modality ORDER BY {order}) AS prev_date
  FROM {rel}
),
{name} AS (
  SELECT *, sum(CASE WHEN rn = 1 THEN 0 WHEN date IS NOT NULL AND prev_date IS NOT NULL AND date - prev_date <= 5
                     THEN 0 ELSE 1 END)
      OVER (PARTITION BY patient_id, modality ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_id
  FROM {name}_o
)"""


_TIE_NATIONAL = "id, date_of_failure, source_group_id, source_type, transplant_group_id"

_TRANSPLANTS = f"""{_TRANSPLANT_HARMONIZED},
{_chained('transplant_harmonized', _TIE_NATIONAL, 'national_chained')},
national_earliest_pick AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, modality, group_id
                               ORDER BY date ASC NULLS LAST, {_asc_last(_TIE_NATIONAL)}) AS pick
  FROM national_chained
),
national_earliest AS (
  SELECT id, patient_id, modality, date, date_of_failure, source_group_id, source_type, transplant_group_id
  FROM national_earliest_pick WHERE pick = 1
),
target_tx AS ({EXTRACT_TARGET_TRANSPLANTS}),
tx_stacked AS (
  SELECT id, patient_id, modality, date, date_of_failure, source_group_id, source_type,
    CAST(NULL AS BIGINT) AS transplant_group_id, {_rank('source_type')} AS rank FROM target_tx
  UNION ALL
  SELECT *, {_rank('source_type')} FROM national_earliest
),
{_chained('tx_stacked', 'rank, ' + _TIE_NATIONAL, 'tx_chained')},
tx_pick AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, modality, group_id
      ORDER BY rank DESC NULLS LAST, date ASC NULLS LAST, {_asc_last(_TIE_NATIONAL)}) AS pick,
    first_value(id IGNORE NULLS) OVER (PARTITION BY patient_id, modality, group_id
      ORDER BY rank DESC NULLS LAST, date ASC NULLS LAST, {_asc_last(_TIE_NATIONAL)}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS carried_id
  FROM tx_chained
),
tx_survivors AS (
  SELECT carried_id AS id, patient_id, modality, date, date_of_failure, source_group_id, source_type
  FROM tx_pick WHERE pick = 1
)"""

CLUSTER_TRANSPLANT_EVENTS = f"""
WITH {_TRANSPLANTS}
SELECT patient_id, modality, date, date_of_failure, transplant_group_id, CAST(group_id AS BIGINT) AS group_id
FROM national_chained
"""

EARLIEST_NATIONAL_TRANSPLANT = f"WITH {_TRANSPLANTS} SELECT * FROM national_earliest"
TRANSPLANT_SURVIVORS = f"WITH {_TRANSPLANTS} SELECT * FROM tx_survivors"

TRANSPLANT_CHANGES = f"""
WITH {_TRANSPLANTS}
SELECT CASE WHEN id IS NULL THEN 'insert' ELSE 'update' END AS action, *
FROM tx_survivors WHERE id IS NULL OR source_type = 'NATIONAL'
"""

# Both histories -----------------------------------------------------------------------

_EPISODE_SURVIVORS = f"episode_survivors AS (WITH {_COMBINED} SELECT {EPISODE_COLS} FROM survivors)"
_TRANSPLANT_SURVIVORS = f"transplant_survivors AS ({TRANSPLANT_SURVIVORS})"

PATIENT_TIMELINE = f"""
WITH {_EPISODE_SURVIVORS}, {_TRANSPLANT_SURVIVORS},
events AS (
  SELECT patient_id, 'treatment' AS kind, id, modality, from_date AS start_date, to_date AS end_date, source_group_id, source_type
  FROM episode_survivors
  UNION ALL
  SELECT CAST(patient_id AS VARCHAR), 'transplant', id, CAST(modality AS VARCHAR), date, date_of_failure,
    CAST(source_group_id AS VARCHAR), source_type
  FROM transplant_survivors
)
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY start_date ASC NULLS LAST, kind,
    {_asc_last('end_date, modality, source_group_id, source_type, id')}) AS INTEGER) AS position,
  kind, id, modality, start_date, end_date, source_group_id, source_type
FROM events WHERE patient_id IS NOT NULL
"""

GRAFT_SURVIVAL = f"""
WITH {_TRANSPLANT_SURVIVORS},
grafts AS (
  SELECT modality, coalesce(date_of_failure <= DATE '2026-06-30', false) AS failed,
    least(coalesce(date_of_failure, DATE '2026-06-30'), DATE '2026-06-30') - date AS days
  FROM transplant_survivors
  WHERE date <= DATE '2026-06-30' AND (date_of_failure IS NULL OR date_of_failure >= date)
),
failures AS (SELECT modality, days, count(*) AS failures FROM grafts WHERE failed GROUP BY modality, days),
risks AS (
  SELECT f.modality, f.days, f.failures, count(*) AS at_risk
  FROM failures f JOIN grafts g ON f.modality IS NOT DISTINCT FROM g.modality AND g.days >= f.days
  GROUP BY ALL
)
SELECT modality, CAST(days AS INTEGER) AS days, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY modality ORDER BY days) AS survival
FROM risks
"""

TREATMENT_DURING_GRAFT = f"""
WITH {_EPISODE_SURVIVORS}, {_TRANSPLANT_SURVIVORS},
common AS (
  SELECT t.patient_id, e.modality AS treatment_modality, e.from_date, e.to_date, t.modality AS transplant_modality,
    t.date AS transplant_date, t.date_of_failure,
    least(coalesce(e.to_date, DATE '2026-06-30'), coalesce(t.date_of_failure - 1, DATE '2026-06-30'), DATE '2026-06-30')
      - greatest(e.from_date, t.date + 1) + 1 AS days
  FROM episode_survivors e JOIN transplant_survivors t ON TRY_CAST(e.patient_id AS BIGINT) = t.patient_id
  WHERE t.date IS NOT NULL AND e.from_date IS NOT NULL
)
SELECT * REPLACE (CAST(days AS INTEGER) AS days) FROM common WHERE days >= 30
"""

EPISODE_LINEAGE = f"""
WITH {_CHANGES},
feed_people AS (SELECT pid, min(ukrdcid) AS feed_id FROM feed_numbers WHERE ukrdcid IS NOT NULL GROUP BY pid),
registry_rows AS (
  SELECT 'feed' AS source, t.id AS source_id, l.target_id AS patient_id, t.admitreasoncode AS code,
    CAST(t.fromtime AS DATE) AS from_date, CAST(t.totime AS DATE) AS to_date
  FROM feed_treatments t LEFT JOIN feed_people p ON t.pid = p.pid
  LEFT JOIN (SELECT feed_id, min(target_id) AS target_id FROM crosswalk GROUP BY feed_id) l ON p.feed_id = l.feed_id
  UNION ALL
  SELECT 'national', CAST(t.rr_no AS VARCHAR), l.target_id, t.treatment_modality, CAST(t.date_start AS DATE), CAST(t.date_end AS DATE)
  FROM national_treatments t
  LEFT JOIN (SELECT national_id, min(target_id) AS target_id FROM crosswalk GROUP BY national_id) l ON t.rr_no = l.national_id
),
merged_ranges AS (
  SELECT DISTINCT 'feed' AS source, patient_id, modality, from_date, to_date, env_from, env_to FROM feed_merged_w
  UNION ALL
  SELECT DISTINCT 'national', patient_id, modality, from_date, to_date, env_from, env_to FROM national_merged_w
),
traced AS (
  SELECT 'target' AS source, id AS source_id, from_date AS start_date,
    CASE WHEN from_date IS NULL THEN 'start_null' WHEN {_LABEL_BAD} THEN 'label_unknown' END AS reason,
    CAST(patient_id AS VARCHAR) AS patient_id, CAST(modality AS VARCHAR) AS modality, from_date, to_date
  FROM target_episodes
  UNION ALL
  SELECT r.source, r.source_id, r.from_date,
    CASE WHEN r.patient_id IS NULL THEN 'unlinked' WHEN r.from_date IS NULL THEN 'start_null' WHEN r.code IS NULL THEN 'modality_null' END,
    r.patient_id, c.equiv_modality, m.env_from, m.env_to
  FROM registry_rows r LEFT JOIN codes c ON r.code = c.registry_code
  LEFT JOIN merged_ranges m ON r.source = m.source AND r.patient_id = m.patient_id AND r.from_date = m.from_date
    AND r.to_date IS NOT DISTINCT FROM m.to_date AND c.equiv_modality IS NOT DISTINCT FROM m.modality
),
clusters AS (SELECT DISTINCT patient_id, modality, from_date, to_date, group_id FROM combined)
SELECT t.source, t.source_id, t.start_date,
  coalesce(t.reason, CASE WHEN s.id IS NULL THEN 'insert' WHEN s.id IN (SELECT id FROM changes WHERE action = 'update') THEN 'update' ELSE 'unchanged' END) AS outcome,
  s.id AS episode_id, s.patient_id, s.modality, s.from_date, s.to_date
FROM traced t
LEFT JOIN clusters c ON t.reason IS NULL AND t.patient_id = c.patient_id AND t.modality IS NOT DISTINCT FROM c.modality
  AND t.from_date = c.from_date AND t.to_date IS NOT DISTINCT FROM c.to_date
LEFT JOIN survivors s ON c.patient_id = s.patient_id AND c.modality IS NOT DISTINCT FROM s.modality AND c.group_id = s.group_id
"""

# Every treated day on its own, then runs of days with one modality.
MAIN_TREATMENT_HISTORY = f"""
WITH {_COMBINED},
treated_days AS (
  SELECT patient_id, modality, from_date, {_rank('source_type')} AS trust,
    CAST(unnest(range(from_date, least(coalesce(to_date, DATE '2026-06-30'), DATE '2026-06-30') + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM survivors WHERE patient_id IS NOT NULL
),
main_days AS (
  SELECT patient_id, modality, day FROM treated_days
  QUALIFY row_number() OVER (PARTITION BY patient_id, day ORDER BY from_date DESC, trust DESC, modality ASC NULLS LAST) = 1
),
numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY patient_id, modality ORDER BY day) AS INTEGER) AS run FROM main_days
)
SELECT patient_id, modality, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM numbered GROUP BY patient_id, modality, run
"""

FEED_COMPLETENESS = """
WITH arrivals AS (
  SELECT CAST(date_trunc('month', fromtime) AS DATE) AS month,
    greatest(date_diff('month', CAST(fromtime AS DATE), CAST(creation_date AS DATE)), 0) AS delay,
    least(date_diff('month', CAST(fromtime AS DATE), DATE '2026-06-30'), 120) AS age
  FROM feed_treatments
  WHERE CAST(fromtime AS DATE) <= DATE '2026-06-30' AND CAST(creation_date AS DATE) <= DATE '2026-06-30'
),
steps AS (SELECT unnest(range(0, 120)) AS step),
growth AS (
  SELECT step, CASE WHEN count(a.month) FILTER (delay <= step) = 0 THEN 1
    ELSE count(*) FILTER (delay <= step + 1) / count(*) FILTER (delay <= step) END AS growth
  FROM steps LEFT JOIN (SELECT * FROM arrivals WHERE delay <= 120) a ON a.age > step GROUP BY step
),
months AS (SELECT month, age, count(*) AS arrived FROM arrivals WHERE delay <= 120 GROUP BY month, age)
SELECT month, arrived, arrived * coalesce(product(growth), 1) AS expected, 1 / coalesce(product(growth), 1) AS completeness
FROM months LEFT JOIN growth ON step >= age GROUP BY month, arrived
"""

ALL: dict[str, str] = {
    "modality_code_lookup": MODALITY_CODE_LOOKUP,
    "satellite_lookup": SATELLITE_LOOKUP,
    "unit_id_lookup": UNIT_ID_LOOKUP,
    "spread_identifiers": SPREAD_IDENTIFIERS,
    "link_feed_by_target_id": LINK_FEED_BY_TARGET_ID,
    "identity_crosswalk": IDENTITY_CROSSWALK,
    "waterfall_national_match": WATERFALL_NATIONAL_MATCH,
    "national_identifier_lookup": NATIONAL_IDENTIFIER_LOOKUP,
    "cohort_scan": COHORT_SCAN,
    "multi_key_scan": MULTI_KEY_SCAN,
    "identifier_conflicts": IDENTIFIER_CONFLICTS,
    "unlinked_national_people": UNLINKED_NATIONAL_PEOPLE,
    "extract_target_episodes": EXTRACT_TARGET_EPISODES,
    "extract_feed_episodes": EXTRACT_FEED_EPISODES,
    "extract_national_episodes": EXTRACT_NATIONAL_EPISODES,
    "extract_target_transplants": EXTRACT_TARGET_TRANSPLANTS,
    "extract_national_transplants": EXTRACT_NATIONAL_TRANSPLANTS,
    "donor_modality": DONOR_MODALITY,
    "source_rank": SOURCE_RANK,
    "patient_last_treatment_end": PATIENT_LAST_TREATMENT_END,
    "late_feed_arrivals": LATE_FEED_ARRIVALS,
    "recode_unit_chain": RECODE_UNIT_CHAIN,
    "unmapped_codes": UNMAPPED_CODES,
    "validate_sources": VALIDATE_SOURCES,
    "harmonize_feed_episodes": HARMONIZE_FEED_EPISODES,
    "harmonize_national_episodes": HARMONIZE_NATIONAL_EPISODES,
    "cluster_ranges": CLUSTER_RANGES,
    "episode_neighbour_flags": EPISODE_NEIGHBOUR_FLAGS,
    "cluster_ranges_textbook": CLUSTER_RANGES_TEXTBOOK,
    "merge_feed_episodes": MERGE_FEED_EPISODES,
    "merge_national_episodes": MERGE_NATIONAL_EPISODES,
    "merge_across_modalities": MERGE_ACROSS_MODALITIES,
    "combine_episode_sources": COMBINE_EPISODE_SOURCES,
    "episode_survivors": EPISODE_SURVIVORS,
    "episode_changes": EPISODE_CHANGES,
    "reconcile_episodes": EPISODE_CHANGES,
    "fill_audit_times": FILL_AUDIT_TIMES,
    "stored_episode_updates_diff": STORED_EPISODE_UPDATES_DIFF,
    "source_agreement": SOURCE_AGREEMENT,
    "duplicate_stored_episodes": DUPLICATE_STORED_EPISODES,
    "modality_census": MODALITY_CENSUS,
    "modality_transitions": MODALITY_TRANSITIONS,
    "time_on_modality": TIME_ON_MODALITY,
    "timeline_gaps": TIMELINE_GAPS,
    "episode_history_as_of": EPISODE_HISTORY_AS_OF,
    "undo_episode_run": UNDO_EPISODE_RUN,
    "patient_timeline": PATIENT_TIMELINE,
    "episode_lineage": EPISODE_LINEAGE,
    "main_treatment_history": MAIN_TREATMENT_HISTORY,
    "feed_completeness": FEED_COMPLETENESS,
    "graft_survival": GRAFT_SURVIVAL,
    "treatment_during_graft": TREATMENT_DURING_GRAFT,
    "harmonize_national_transplants": HARMONIZE_NATIONAL_TRANSPLANTS,
    "cluster_transplant_events": CLUSTER_TRANSPLANT_EVENTS,
    "earliest_national_transplant": EARLIEST_NATIONAL_TRANSPLANT,
    "transplant_survivors": TRANSPLANT_SURVIVORS,
    "transplant_changes": TRANSPLANT_CHANGES,
    "reconcile_transplants": TRANSPLANT_CHANGES,
    "streaming_feed_merge": MERGE_FEED_EPISODES,
    "streaming_transplant_dedup": EARLIEST_NATIONAL_TRANSPLANT,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
}
