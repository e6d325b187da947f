"""Parse landed carrier files into typed-as-text DataFrames.

Landed files arrive as tables of physical lines (``feed_lines``: file name,
line number, text, landing time) and of top-level XML elements
(``policy_xml``).  Each reader selects its layout's files by name, parses
every line with a declared, all-string layout and drops exact copies of a
line, so that leading zeros, case and malformed values reach
the later steps untouched.  Parsing stays inside Spark's own CSV and XML
expression parsers (``from_csv``, ``from_xml``); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import empty_to_null, file_base_name, strip_blanks

# Headerless enrollment layout: the 39 columns in file order.
HEADERLESS_COLUMNS = [
    "COMPANY", "POLICY", "INSURED-FIRST", "INSURED-MIDDLE", "INSURED-LAST",
    "ADDRESS-1", "ADDRESS-2", "CITY", "STATE", "ZIP",
    "TELEPHONE", "HICN", "SSN", "STATUS", "STATUS-REASON",
    "APP-SIG-DATE", "EFF-DATE", "ISSUED-DATE", "TERM-DATE", "PLAN-CODE",
    "PLAN-DESC", "GROSS-ANN-PREM", "MODAL-PREM", "BILL-METHOD", "BILL-MODE",
    "AGENT-NUMBER", "AGENT-FULL-NAME", "APPLICATION-ID", "INSURED-BIRTH-DATE", "UW-CODE",
    "PAID-TO-DATE", "ISSUE-STATE", "ORIG-ANNUALIZED-PREMIUM", "AGENT-SPLIT-PERC", "HOUSEHOLD-DISCOUNT",
    "ISSUE-AGE", "AGENCY-NUMBER", "EMAIL-ADDRESS", "GENDER",
]

# Delimited member files: the header columns the reader returns, in output order.
DELIMITED_COLUMNS = [
    "UMID", "Member", "DOB", "Gender", "Address", "City", "State", "Zip", "Phone",
    "Product", "Plan_Name", "Eff_Date", "Term_Date", "Agent_ID",
]

# Fixed-width status files: field name and zero-based inclusive offsets.
FIXED_WIDTH_LAYOUT = [
    ("product", 33, 34),
    ("member", 36, 70),
    ("status_code", 121, 121),
    ("eff_date", 146, 153),
    ("term_date", 162, 169),
    ("dob", 172, 179),
    ("zip", 332, 336),
    ("umid", 862, 876),
]

# XML element fields (child element name, output column).
POLICY_FIELDS = [
    ("PolNumber", "pol_number"),
    ("PolicyStatus", "policy_status"),
    ("Jurisdiction", "jurisdiction"),
    ("EffDate", "eff_date"),
    ("IssueDate", "issue_date"),
    ("LineOfBusiness", "line_of_business"),
    ("ProductType", "product_type"),
    ("ProductCode", "product_code"),
    ("CarrierCode", "carrier_code"),
    ("PlanName", "plan_name"),
]
PERSON_FIELDS = [
    ("FirstName", "first_name"),
    ("LastName", "last_name"),
    ("BirthDate", "birth_date"),
    ("Gender", "gender"),
]

# CSV dialect of the landed files: comma, double quotes, a doubled quote escapes one.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_STRING = T.StringType()


def snake(name: str) -> str:
    """Layout name to column name: lower case, hyphens as underscores."""
    return name.lower().replace("-", "_")


def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, _STRING) for n in names])


POLICY_SCHEMA = T.StructType(
    [T.StructField(tag, _STRING) for tag, _ in POLICY_FIELDS]
    + [
        T.StructField(
            "Life",
            T.StructType(
                [
                    T.StructField(
                        "Coverage",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(
                                        "LifeParticipant",
                                        T.ArrayType(T.StructType([T.StructField("_PartyID", _STRING)])),
                                    )
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
    + [T.StructField("_corrupt_record", _STRING)]
)
PARTY_SCHEMA = T.StructType(
    [
        T.StructField("_id", _STRING),
        T.StructField("Person", _string_schema([tag for tag, _ in PERSON_FIELDS])),
    ]
)
# Element text is kept verbatim: no trimming, no type inference.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def once_each(rows: DataFrame, row_no: str) -> DataFrame:
    """One row per line or element of a file: exact copies count once.

    Readers call this after parsing, so that only the columns in use are exchanged, never the raw text.
    """
    return rows.dropDuplicates(["source_file", row_no])


def _under(path: Column, folder: str) -> Column:
    return path.startswith(folder) | path.contains("/" + folder)


def is_headerless_file(path: Column) -> Column:
    name = file_base_name(path)
    return _under(path, "landing/aldermoor/") & name.contains("Enrollment_Status") & name.endswith(".txt")


def is_delimited_file(path: Column) -> Column:
    return _under(path, "landing/brightwell/") & file_base_name(path).contains("EP10")


def is_fixed_width_file(path: Column) -> Column:
    name = file_base_name(path)
    return name.startswith("Status_") & name.endswith(".dat")


def _csv_fields(line: Column, names: list[str]) -> Column:
    return F.from_csv(line, _string_schema(names).simpleString(), CSV_OPTIONS)


def read_fixed_width(feed_lines: DataFrame) -> DataFrame:
    """Fixed-width status lines cut into their eight fields, as text.

    Positions past the end of a short line are empty; every field loses
    surrounding spaces and tabs and an empty field is null.
    """
    lines = feed_lines.filter(is_fixed_width_file(F.col("file_name")))
    fields = [
        strip_blanks(F.substring("line", start + 1, end - start + 1)).alias(name)
        for name, start, end in FIXED_WIDTH_LAYOUT
    ]
    return once_each(lines.select(F.col("file_name").alias("source_file"), "line_no", *fields, "line"), "line_no")


def read_headerless(feed_lines: DataFrame) -> DataFrame:
    """Headerless enrollment lines split into the 39 positional columns, as text."""
    lines = feed_lines.filter(is_headerless_file(F.col("file_name")))
    parsed = lines.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        _csv_fields(F.col("line"), [f"c{i}" for i in range(len(HEADERLESS_COLUMNS))]).alias("f"),
        "line",
    )
    cols = [empty_to_null(F.col(f"f.c{i}")).alias(snake(n)) for i, n in enumerate(HEADERLESS_COLUMNS)]
    return once_each(parsed.select("source_file", "line_no", *cols, "line"), "line_no")


def read_delimited(feed_lines: DataFrame) -> DataFrame:
    """Delimited member lines named by their file's header line, as text.

    Line 1 of a file is its header.  Data fields are matched to output
    columns by header name, so files whose header orders the columns
    differently still parse right.  The per-file header table is tiny, and
    adaptive execution broadcasts it after measuring it; a file holding
    most of the rows is split by the skew-join handling.
    """
    lines = feed_lines.filter(is_delimited_file(F.col("file_name")))
    # As many fields as the widest header can have; quoted commas only make this larger.
    commas = lines.filter(F.col("line_no") == 1).agg(
        F.max(F.size(F.split("line", ",")))).first()[0]
    width = [f"c{i}" for i in range(commas or 1)]
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("source_file"),
        F.transform(as_array_col(_csv_fields(F.col("line"), width), width), F.lower).alias("header"),
    ).dropDuplicates(["source_file"])
    data = lines.filter(F.col("line_no") > 1).select(
        F.col("file_name").alias("source_file"),
        "line_no",
        as_array_col(_csv_fields(F.col("line"), width), width).alias("fields"),
        "line",
    )
    joined = data.join(headers, "source_file", "left")
    cols = []
    for name in DELIMITED_COLUMNS:
        pos = F.array_position(F.col("header"), name.lower())
        cols.append(empty_to_null(F.get(F.col("fields"), (pos - 1).cast("int"))).alias(snake(name)))
    return once_each(joined.select("source_file", "line_no", *cols, "line"), "line_no")


def as_array_col(struct: Column, names: list[str]) -> Column:
    return F.array(*[struct.getField(c) for c in names])


def _xml_text(c: Column) -> Column:
    return empty_to_null(c)


def _xml_at_any_depth(direct: Column, tag: str) -> Column:
    """The direct child's text; where there is none but the tag occurs, that of the first element so named.

    A fragment that is not well-formed has no values.
    """
    element = F.regexp_extract("fragment", rf"(?s)<{tag}(?:\s[^>]*)?>.*?</{tag}>", 0)
    deeper = F.from_xml(F.concat(F.lit("<_>"), element, F.lit("</_>")), f"{tag} string", XML_OPTIONS).getField(tag)
    searched = F.when(F.col("p._corrupt_record").isNull() & F.col("fragment").contains(f"<{tag}"), deeper)
    return F.coalesce(_xml_text(direct), _xml_text(searched))


def is_policy_fragment(fragment: Column) -> Column:
    return fragment.rlike(r"^\s*<Policy[\s>/]")


def is_party_fragment(fragment: Column) -> Column:
    return fragment.rlike(r"^\s*<Party[\s>/]")


def read_xml_policies(policy_xml: DataFrame) -> DataFrame:
    """One row per Policy element with its fields and first participant's party id."""
    rows = policy_xml.filter(is_policy_fragment(F.col("fragment")))
    parsed = rows.select(
        F.col("file_name").alias("source_file"),
        "element_no",
        F.from_xml("fragment", POLICY_SCHEMA, XML_OPTIONS).alias("p"),
        "fragment",
    )
    none = F.array().cast("array<struct<_PartyID:string>>")
    participants = F.flatten(F.transform("p.Life.Coverage", lambda c: F.coalesce(c.getField("LifeParticipant"), none)))
    participant = F.get(participants, 0)
    return once_each(parsed.select(
        "source_file",
        "element_no",
        *[_xml_at_any_depth(F.col(f"p.{tag}"), tag).alias(name) for tag, name in POLICY_FIELDS],
        _xml_text(participant.getField("_PartyID")).alias("party_id"),
    ), "element_no")


def read_xml_parties(policy_xml: DataFrame) -> DataFrame:
    """One row per Party element: its id and optional person fields."""
    rows = policy_xml.filter(is_party_fragment(F.col("fragment")))
    parsed = rows.select(
        F.col("file_name").alias("source_file"),
        "element_no",
        F.from_xml("fragment", PARTY_SCHEMA, XML_OPTIONS).alias("q"),
    )
    return once_each(parsed.select(
        "source_file",
        "element_no",
        _xml_text(F.col("q._id")).alias("party_id"),
        *[_xml_text(F.col(f"q.Person.{tag}")).alias(name) for tag, name in PERSON_FIELDS],
    ), "element_no")


def resolve_policy_party(policies: DataFrame, parties: DataFrame) -> DataFrame:
    """Attach the insured person of the same file to each policy element.

    Party ids repeat across files, so the join key is (file, party id).  A
    party id repeated within one file keeps its last element.
    """
    people = (
        parties.filter(F.col("party_id").isNotNull())
        .groupBy("source_file", "party_id")
        .agg(
            F.max_by(
                F.struct(*[F.col(n) for _, n in PERSON_FIELDS]), F.col("element_no")
            ).alias("person")
        )
    )
    return policies.join(people, ["source_file", "party_id"], "left").select(
        *policies.columns, *[F.col(f"person.{n}").alias(n) for _, n in PERSON_FIELDS]
    )
