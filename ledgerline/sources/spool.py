"""Call-record spool files: headerless ``;`` text with control lines.

Each line is parsed with built-in column functions only, so parsing stays in
generated JVM code. A line is a control line, a valid record of 65 typed
fields, or a reject with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 65 fields of a call record, in file order, with their types.
CALL_RECORD_FIELDS = [
    ("internalreferenceid", "string"), ("firstreferenceid", "string"), ("seqno", "long"),
    ("unconditionallycharged", "boolean"), ("callreferencenumber", "string"), ("ano", "string"),
    ("bno", "string"), ("cno", "string"), ("receiveddestinationno", "string"), ("imsi", "long"),
    ("subscriptionnum", "long"), ("mainphoneno", "long"), ("mainimsi", "long"),
    ("otherpartyserviceproviderid", "string"), ("callingcardserialno", "long"),
    ("callingcardnumberseries", "string"), ("location", "string"), ("mobileCountryCode", "string"),
    ("mobileNetworkCode", "string"), ("locationAreaCode", "string"), ("cellIdentity", "string"),
    ("routingAreaCode", "string"), ("serviceAreaCode", "string"), ("trackingAreaCode", "string"),
    ("eUtranCellIdentifier", "string"), ("calltype", "int"), ("creationtime", "string"),
    ("starttime", "string"), ("localstarttime", "string"), ("duration", "long"),
    ("chargedduration", "long"), ("rateplanid", "string"), ("rateplanname", "string"),
    ("deviations", "string"), ("accountnum", "long"), ("cost", "double"), ("initialcost", "double"),
    ("minutecost", "double"), ("taxamount", "double"), ("taxuuid", "string"), ("taxname", "string"),
    ("currency", "string"), ("cappingcountertypeid", "string"), ("cappingcountertypename", "string"),
    ("cappingcountertypeproductname", "string"), ("terminationreason", "int"), ("origzone", "string"),
    ("termzone", "string"), ("tariff", "string"), ("subscriptiontypeid", "string"),
    ("subscriptiontypename", "string"), ("home", "boolean"), ("familyfriend", "boolean"),
    ("accounttypeid", "string"), ("accounttypename", "string"),
    ("anopresentationrestricted", "boolean"), ("timezoneid", "string"), ("postbalance", "double"),
    ("usedcountervaluesamount", "double"), ("usedcountervaluestime", "double"),
    ("usedcountervaluesinteger", "int"), ("usedcounterdetails", "string"),
    ("delegatingcounterid", "string"), ("subscriptionproperty", "string"), ("recordtags", "string"),
]
KEY_FIELD = "internalreferenceid"

# Words that open a control line of a spool file.
CONTROL_WORDS = ["DOMAIN", "TABLE", "VERSION", "PERIODSTART", "PERIODEND", "SEQNO", "RECORDCOUNT"]
CONTROL_PATTERN = "^(?:" + "|".join(CONTROL_WORDS) + r")(?![\p{L}\p{N}_])"

_FIELD_PATTERN = {
    "string": "[^;]*",
    "long": "[+-]?[0-9]+",
    "int": "[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "boolean": "true|false",
}
_SPARK_TYPE = {"string": "string", "long": "bigint", "int": "int",
               "double": "double", "boolean": "boolean"}


def is_control_line(line: Column) -> Column:
    """First whole word (letters, digits, underscore) is a control word."""
    return line.rlike(CONTROL_PATTERN)


def blank_null_substrings(line: Column) -> Column:
    """Remove every ``NULL`` anywhere in a line, as a plain ``sed`` would."""
    return F.replace(line, F.lit("NULL"), F.lit(""))


def _field_regex(kind: str) -> str:
    if kind == "string":
        return _FIELD_PATTERN[kind]
    return f"(?:|NULL|{_FIELD_PATTERN[kind]})"


def line_regex(fields: list[tuple[str, str]]) -> str:
    """One anchored pattern that a valid record line matches as a whole:
    the right number of fields, a non-empty key and typed values."""
    parts = []
    for name, kind in fields:
        if name == KEY_FIELD:
            parts.append(f"(?!NULL(?:;|$))(?:{_FIELD_PATTERN[kind]})" if kind != "string"
                         else "(?!NULL(?:;|$))[^;]+")
        else:
            parts.append(_field_regex(kind))
    return "^" + ";".join(parts) + "$"


def parse_call_records(lines: DataFrame, line_col: str = "line",
                       fields: list[tuple[str, str]] | None = None,
                       keep_control: bool = False) -> DataFrame:
    """Split non-control lines into typed fields and a reject reason.

    Adds ``reject_reason`` (null for a valid record) and one column per
    field, typed when the line is valid. An empty field or the whole-field
    text ``NULL`` is null; ``ANNULLED`` stays. Control lines are dropped,
    or with ``keep_control`` kept and flagged in ``is_control``.

    Validity is one anchored regular expression over the whole line plus a
    range check of the integer fields, which keeps the generated code small;
    the detailed reason is only worked out for rejected lines.
    """
    fields = fields or CALL_RECORD_FIELDS
    if keep_control:
        records = lines.withColumn("is_control", is_control_line(F.col(line_col)))
    else:
        records = lines.where(~is_control_line(F.col(line_col)))
    keep = list(records.columns)
    arr = F.split(F.col(line_col), ";", -1)
    staged = records.select(*keep, arr.alias("_fields"),
                            F.col(line_col).rlike(line_regex(fields)).alias("_shape_ok"))
    fcol = F.col("_fields")
    values = {name: F.when((F.get(fcol, i) != "") & (F.get(fcol, i) != "NULL"), F.get(fcol, i))
              for i, (name, _) in enumerate(fields)}
    in_range = F.lit(True)
    for name, kind in fields:
        if kind in ("long", "int"):
            v = values[name]
            in_range = in_range & (v.isNull() | v.try_cast(_SPARK_TYPE[kind]).isNotNull())
    ok = F.col("_shape_ok") & in_range
    names = F.array(*[F.lit(n) for n, _ in fields])
    patterns = F.array(*[F.lit("^" + _field_regex(k) + "$") for _, k in fields])
    first_bad = F.array_position(
        F.zip_with(fcol, patterns, lambda v, p: ~F.regexp_like(v, p)), True)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.size(fcol) != len(fields),
                    F.concat(F.lit(f"expected {len(fields)} fields, found "),
                             F.size(fcol).cast("string")))
              .when(values[KEY_FIELD].isNull(), F.lit("empty key"))
              .otherwise(F.coalesce(
                  F.concat(F.lit("not a valid value of its type: "),
                           F.get(names, (first_bad - 1).cast("int"))),
                  F.lit("integer out of range"))))
    with_reason = staged.select(*keep, "_fields", reason.alias("reject_reason"))
    good = F.col("reject_reason").isNull()
    typed = []
    for name, kind in fields:
        c = values[name]
        c = (c == "true") if kind == "boolean" else c.cast(_SPARK_TYPE[kind])
        typed.append(F.when(good, c).alias(name))
    return with_reason.select(*keep, "reject_reason", *typed)


def read_spool_text(spark: SparkSession, folder: str, glob: str = "*.dat",
                    streaming: bool = False, files_per_batch: int | None = None,
                    file_name: Column | None = None) -> DataFrame:
    """Spool files as ``file_name, line_no, line``, one row per text line.

    Each file is read whole, so line numbers are exact; files are spread
    over tasks, and one file must fit in a row (well under 2 GB), as spool
    files do. Lines end with ``\n`` or ``\r\n``. ``file_name`` may derive
    the spool file name from ``_metadata`` when files are stored under
    another name.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = (reader.format("text").option("wholetext", True)
           .option("pathGlobFilter", glob).load(folder)
           .select((file_name if file_name is not None else F.col("_metadata.file_name"))
                   .alias("file_name"), "value"))
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return raw.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")) \
        .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
