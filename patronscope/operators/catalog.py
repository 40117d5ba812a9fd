"""Field catalogue rules: roles, polarity, privacy flags and user overrides.

The catalogue is a DataFrame with one row per (dataset, column). Every rule
here is one SQL expression over it (CASE chains generated from the
vocabularies), so a warehouse-wide catalogue is classified in a single
projection without joins. Rule functions take the name of the column that
holds the normalised column name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions import vocab
from patronscope.functions.text import normalise_name, normalise_name_expr


def _q(text: str) -> str:
    """SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _keyword_rows():
    rows = []
    for priority, role in enumerate(vocab.ROLE_PRIORITY):
        for order, kw in enumerate(vocab.ROLE_KEYWORDS.get(role, [])):
            rows.append((role, priority, order, kw, normalise_name(kw)))
    return rows


def keyword_role_sql(n: str) -> str:
    """First exact keyword match in priority order (0.96), else first contained keyword (0.88)."""
    pairs = ", ".join(
        f"named_struct('role', {_q(r)}, 'keyword', {_q(kw)}, 'kn', {_q(kn)})" for r, _p, _o, kw, kn in _keyword_rows() if kn
    )
    arr = f"array({pairs})"
    exact = f"try_element_at(filter({arr}, s -> s.kn = {n}), 1)"
    contained = f"try_element_at(filter({arr}, s -> contains({n}, s.kn)), 1)"

    def out(hit: str, conf: float) -> str:
        return f"named_struct('role', {hit}.role, 'confidence', CAST({conf} AS DOUBLE), 'keyword', {hit}.keyword)"

    return f"CASE WHEN {exact} IS NOT NULL THEN {out(exact, 0.96)} WHEN {contained} IS NOT NULL THEN {out(contained, 0.88)} END"


def keyword_role(n: str) -> Column:
    """Struct(role, confidence, keyword) from the normalised name in column ``n``, or null.

    Roles are tried in priority order and keywords in their listed order. An
    exact name match anywhere wins with 0.96; otherwise the first keyword the
    name contains wins with 0.88.
    """
    return F.expr(keyword_role_sql(n))


def adjust_role(role: str, score: str, n: str) -> Column:
    """Correct a keyword role with profile flags; returns struct(role, confidence, reason).

    Expects columns id_like, datetime_like, text_like, binary_like,
    is_numeric and categorical on the frame.
    """
    def f(c: str) -> str:
        return f"coalesce({c}, false)"

    s = f"coalesce({score}, 0.0D)"
    boosted = f"greatest({s}, 0.9D)"

    def out(r: str, c: str, why: str) -> str:
        return f"named_struct('role', {r}, 'confidence', CAST({c} AS DOUBLE), 'reason', {_q(why)})"

    id_role = (
        f"CASE WHEN contains({n}, 'company') THEN 'company_id' WHEN contains({n}, 'account') THEN 'account_id' "
        f"WHEN contains({n}, 'household') THEN 'household_id' ELSE 'customer_id' END"
    )
    capped = (
        f"CASE WHEN {role} IN {_in(vocab.BEHAVIOURAL_ROLES)} AND NOT ({f('is_numeric')} OR {f('binary_like')} OR {f('categorical')}) "
        f"THEN least({s}, 0.65D) ELSE {s} END"
    )
    capped = f"CASE WHEN {role} = 'date_or_time' AND NOT {f('datetime_like')} THEN least({capped}, 0.7D) ELSE {capped} END"
    sql = (
        f"CASE WHEN {f('id_like')} AND ({role} IS NULL OR {role} IN {_in(vocab.IDENTITY_ROLES)}) "
        f"THEN {out(id_role, boosted, 'values look like identifiers')} "
        f"WHEN {role} IS NULL AND {f('datetime_like')} THEN {out(_q('date_or_time'), '0.82', 'values or name look like dates')} "
        f"WHEN {role} IS NULL AND {f('text_like')} THEN {out(_q('free_text'), '0.8', 'long high-cardinality text')} "
        f"WHEN {role} IS NULL AND {f('binary_like')} THEN {out(_q('binary_target'), '0.45', 'binary field without a stronger keyword')} "
        f"WHEN {role} IS NULL THEN {out(_q('unknown'), '0.3', 'no confident keyword or pattern')} "
        f"WHEN {role} = 'conversion_or_response' AND {f('binary_like')} "
        f"THEN {out(_q('binary_target'), f'greatest({s}, 0.88D)', 'binary response usable as target')} "
        f"WHEN {role} IN ('annual_revenue', 'contract_value') AND {f('is_numeric')} THEN {out(role, boosted, 'numeric B2B value field')} "
        f"ELSE {out(role, capped, 'keyword role kept')} END"
    )
    return F.expr(sql)


def _first_contained_sql(n: str, words) -> str:
    """First word (in list order) equal to or contained in ``n``, else null."""
    branches = " ".join(f"WHEN contains({n}, {_q(normalise_name(w))}) THEN {_q(w)}" for w in words)
    return f"CASE {branches} END"


def polarity(n: str, role: str) -> Column:
    """Struct(polarity, confidence) from the role and the name words."""
    neg = _first_contained_sql(n, vocab.NEGATIVE_POLARITY_WORDS)
    pos = _first_contained_sql(n, vocab.POSITIVE_POLARITY_WORDS)
    default = " ".join(f"WHEN {role} = {_q(r)} THEN {_q(p)}" for r, p in vocab.DEFAULT_POLARITY_BY_ROLE.items())
    default = f"CASE {default} END"

    def out(p: str, c: float) -> str:
        return f"named_struct('polarity', {p}, 'confidence', CAST({c} AS DOUBLE))"

    sql = (
        f"CASE WHEN {role} IN {_in(vocab.NEUTRAL_ROLES)} THEN {out(_q('neutral'), 0.95)} "
        f"WHEN ({neg}) IS NOT NULL THEN {out(_q('negative'), 0.95)} "
        f"WHEN ({pos}) IS NOT NULL THEN {out(_q('positive'), 0.9)} "
        f"WHEN ({default}) IS NOT NULL THEN {out(default, 0.8)} "
        f"ELSE {out(_q('unknown'), 0.35)} END"
    )
    return F.expr(sql)


def _any_contains_sql(n: str, words) -> str:
    return "(" + " OR ".join(f"contains({n}, {_q(w)})" for w in words) + ")"


def privacy_name_reasons(n: str) -> Column:
    """Array of name-based privacy reasons; empty when the name looks harmless."""
    tokens = f"split({n}, '_')"
    business = _any_contains_sql(n, vocab.BEHAVIOURAL_BUSINESS_HINTS)
    direct = _first_contained_sql(n, sorted(vocab.DIRECT_PII_HINTS))
    direct_ok = f"(({direct}) IS NOT NULL AND NOT (({direct}) IN {_in(vocab.CONTACT_PII_HINTS)} AND {business}))"
    person = f"({n} IN {_in(vocab.PERSON_NAME_HINTS)} OR {_any_contains_sql(n, vocab.PERSON_NAME_PARTS)})"
    context = f"(array_contains({tokens}, 'name') AND arrays_overlap({tokens}, array{_in(vocab.PERSON_CONTEXT_HINTS)}))"
    special = _first_contained_sql(n, sorted(vocab.SPECIAL_CATEGORY_HINTS))
    health = f"(array_contains({tokens}, 'health') AND NOT {n} IN {_in(vocab.BUSINESS_HEALTH_HINTS)})"
    fallback = " ".join(f"WHEN contains({n}, {_q(h)}) AND NOT {business} THEN {_q(h)}" for h in vocab.SENSITIVE_NAME_HINTS)
    fallback = f"CASE {fallback} END"
    reasons = (
        "array_compact(array("
        f"CASE WHEN {direct_ok} THEN concat('name contains direct personal-data hint ''', {direct}, '''') END, "
        f"CASE WHEN {person} OR {context} THEN 'name appears to identify a person' END, "
        f"CASE WHEN ({special}) IS NOT NULL THEN concat('name contains special-category hint ''', {special}, '''') END, "
        f"CASE WHEN {health} THEN 'name may refer to personal health' END))"
    )
    with_fallback = (
        f"CASE WHEN size({reasons}) = 0 AND ({fallback}) IS NOT NULL "
        f"THEN array(concat('name contains sensitive hint ''', {fallback}, '''')) ELSE {reasons} END"
    )
    sql = f"CASE WHEN {n} IN {_in(vocab.BUSINESS_HEALTH_HINTS)} THEN CAST(array() AS array<string>) ELSE {with_fallback} END"
    return F.expr(sql)


def names_personal_data(n: str) -> Column:
    """Whether any hint in the normalised name marks personal, sensitive or health data; business metrics are exempt."""
    tokens, business = f"split({n}, '_')", _any_contains_sql(n, vocab.BEHAVIOURAL_BUSINESS_HINTS)
    direct = _any_contains_sql(n, sorted(set(vocab.DIRECT_PII_HINTS) - set(vocab.CONTACT_PII_HINTS)))
    person = f"({n} IN {_in(vocab.PERSON_NAME_HINTS)} OR {_any_contains_sql(n, vocab.PERSON_NAME_PARTS)})"
    context = f"(array_contains({tokens}, 'name') AND arrays_overlap({tokens}, array{_in(vocab.PERSON_CONTEXT_HINTS)}))"
    special = _any_contains_sql(n, vocab.SPECIAL_CATEGORY_HINTS)
    hinted = _any_contains_sql(n, sorted({*vocab.CONTACT_PII_HINTS, *vocab.SENSITIVE_NAME_HINTS}))
    found = f"({direct} OR {person} OR {context} OR {special} OR array_contains({tokens}, 'health') OR ({hinted} AND NOT {business}))"
    return F.expr(f"{found} AND NOT {n} IN {_in(vocab.BUSINESS_HEALTH_HINTS)}")


def latest_edits(overrides: DataFrame) -> DataFrame:
    """Per (dataset, normalised column key): the edit with the latest edited_at.

    Identical repeated edits count once; among differing edits with the same
    time the greatest struct wins (deterministic). ``role`` may be null (reset).
    """
    edits = overrides.dropDuplicates().withColumn("column_key", F.lower(F.trim("column_name")))
    latest = edits.groupBy("dataset", "column_key").agg(
        F.max(F.struct("edited_at", "role", "polarity", "column_name", "edited_by")).alias("e")
    )
    return latest.select(
        "dataset",
        "column_key",
        F.col("e.column_name").alias("column_name"),
        F.col("e.role").alias("role"),
        F.col("e.polarity").alias("polarity"),
        F.col("e.edited_at").alias("edited_at"),
    )


def effective_mapping(overrides: DataFrame) -> DataFrame:
    """Confirmed mapping from edits alone: latest edit per column, null/'ignore' roles left out.

    ``column_name`` is the normalised key (trimmed, lower-cased).
    """
    return (
        latest_edits(overrides)
        .where(F.col("role").isNotNull() & (F.col("role") != "ignore"))
        .select("dataset", F.col("column_key").alias("column_name"), "role", "polarity", "edited_at")
    )


def role_dim(spark, sets: dict[str, list[str]], set_col: str) -> DataFrame:
    """Small (set, role) dimension from a dict of role lists."""
    rows = [(k, r) for k, roles in sets.items() for r in roles]
    return spark.createDataFrame(rows, f"{set_col} string, role string")


def normalised(col: str = "column_name") -> Column:
    return normalise_name_expr(F.col(col))
