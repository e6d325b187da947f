"""Readers on hand-built landed lines, including malformed ones (all invented)."""

import datetime as dt

from feedwright.operators.normalize import normalize_delimited, normalize_fixed_width, normalize_headerless
from feedwright.sources.landing import (
    HEADERLESS_COLUMNS, read_delimited, read_fixed_width, read_headerless, read_xml_parties, read_xml_policies,
    resolve_policy_party,
)

T0 = dt.datetime(2026, 1, 2, 12, 0)


def lines(spark, rows):
    return spark.createDataFrame(
        [(f, n, text, T0) for f, n, text in rows], "file_name string, line_no long, line string, received_at timestamp"
    )


def fixed_line(**fields):
    layout = {"product": 33, "member": 36, "status": 121, "eff": 146, "term": 162, "dob": 172, "zip": 332,
              "umid": 862}
    buf = [" "] * 877
    for name, value in fields.items():
        start = layout[name]
        buf[start:start + len(value)] = list(value)
    return "".join(buf).rstrip()


def test_fixed_width_fields_and_short_lines(spark):
    full = fixed_line(product="MS", member="DOE", status="T", eff="01012021", dob="03071955", zip="01234",
                      umid="123456781")
    short = fixed_line(product="MS", member="O'DOE", status="A", eff="02012021")
    tabbed = fixed_line(product="MS", member="\tROE", status="D", eff="03012021")
    rows = [("landing/dunmore/Status_X_20260101.dat", 1, full), ("landing/dunmore/Status_X_20260101.dat", 1, full),
            ("landing/dunmore/Status_X_20260101.dat", 2, short), ("landing/dunmore/Status_X_20260101.dat", 3, tabbed),
            ("landing/dunmore/Status_X_20260101.dat", 4, fixed_line(member="NOEFF", status="A")),
            ("landing/dunmore/other.dat", 1, full)]
    raw = read_fixed_width(lines(spark, rows))
    got = {r["line_no"]: r for r in raw.collect()}
    assert len(got) == 4 and raw.count() == 4
    assert got[1]["umid"] == "123456781" and got[1]["zip"] == "01234" and got[1]["term_date"] is None
    assert got[2]["member"] == "O'DOE" and got[2]["umid"] is None and got[2]["dob"] is None
    assert got[3]["member"] == "ROE"
    norm = {r["line_no"]: r for r in normalize_fixed_width(raw).collect()}
    assert set(norm) == {1, 2, 3}
    assert norm[1]["number"] == "012345678-1"
    assert norm[1]["match_key"] == "Doe_1955_3_7_1234_Dunmore_2021_1_1_Medicare Supplement"
    assert norm[2]["match_key"] is None


def test_headerless_csv_quoting(spark):
    values = [""] * 39
    values[1] = "AL1"
    values[4] = "DOE"
    values[5] = '"12 Elm St, Apt 4"'
    values[14] = "Active"
    values[16] = "20210101"
    values[20] = "Cancer Only"
    values[28] = "3071955"
    values[9] = "01234"
    values[26] = '"Agent ""Ace"" Roe"'
    row = ",".join(values)
    rows = [("landing/aldermoor/A_1_Enrollment_Status_FULL_20260101.txt", 1, row),
            ("landing/aldermoor/A_1_Enrollment_Status_FULL_20260101.txt", 2, "AL2,ONLY,THREE"),
            ("landing/aldermoor/notes.txt", 1, row)]
    raw = read_headerless(lines(spark, rows))
    assert raw.columns[2:41] == [c.lower().replace("-", "_") for c in HEADERLESS_COLUMNS]
    got = {r["line_no"]: r for r in raw.collect()}
    assert len(got) == 2
    assert got[1]["address_1"] == "12 Elm St, Apt 4"
    assert got[1]["agent_full_name"] == 'Agent "Ace" Roe'
    assert got[1]["zip"] == "01234" and got[1]["insured_middle"] is None
    assert got[2]["insured_first"] == "THREE" and got[2]["gender"] is None
    norm = {r["line_no"]: r for r in normalize_headerless(raw).collect()}
    assert norm[1]["match_key"] == "DOE_1955_3_7_1234_Aldermoor_2021_1_1_Cancer, Heart Attack & Stroke"
    assert norm[1]["birth_date"] == dt.date(1955, 3, 7)


def test_delimited_header_names_columns(spark):
    f1 = "landing/brightwell/EP10_A1_01022026_000000_1.csv"
    f2 = "landing/brightwell/EP10_A2_01032026_000000_1.csv"
    header = "UMID,Member,DOB,Gender,Address,City,State,Zip,Phone,Product,Plan_Name,Eff_Date,Term_Date,Agent_ID"
    swapped = "Member,UMID,DOB,Gender,Address,City,State,Zip,Phone,Product,Plan_Name,Eff_Date,Term_Date,Agent_ID"
    rows = [(f1, 1, header),
            (f1, 2, 'BW1,"VAN DOE, PAT",3/7/1955,F,1 Elm,Town,ME,01234,555,CP - HMO,P,1/1/2021,12/31/9999,A1'),
            (f1, 3, "BW2,SHORT"),
            (f2, 1, swapped),
            (f2, 2, '"ROE, KIM",BW3,3/7/1955,F,1 Elm,Town,ME,01234,555,Current MES,P,1/1/2021,12/31/9999,A1')]
    raw = read_delimited(lines(spark, rows))
    got = {(r["source_file"], r["line_no"]): r for r in raw.collect()}
    assert len(got) == 3
    assert got[(f1, 2)]["member"] == "VAN DOE, PAT" and got[(f1, 2)]["zip"] == "01234"
    assert got[(f1, 3)]["member"] == "SHORT" and got[(f1, 3)]["dob"] is None
    assert got[(f2, 2)]["umid"] == "BW3" and got[(f2, 2)]["member"] == "ROE, KIM"
    norm = normalize_delimited(raw).collect()
    assert [r["number"] for r in norm] == ["BW1"]
    assert norm[0]["match_key"] == "Vandoe_1955_3_7_1234_Brightwell_2021_1_1_Medicare Advantage"


def test_xml_policies_and_parties(spark):
    frags = [
        (1, '<Policy><PolNumber>007</PolNumber><PolicyStatus> Issued</PolicyStatus><EffDate>2021-05-01</EffDate>'
            '<ProductType></ProductType><Life><Coverage><LifeParticipant PartyID="P1"/>'
            '<LifeParticipant PartyID="P2"/></Coverage></Life></Policy>'),
        (2, '<Policy><PolNumber>008</PolNumber><Life><Coverage><LifeParticipant PartyID="P1"/></Coverage></Life>'
            '</Policy>'),
        (3, '<Policy><PolNumber>009</PolNumber></Policy>'),
        (4, '<Party id="P1"><Person><FirstName>Pat</FirstName><LastName>DOE</LastName>'
            '<BirthDate>1955-03-07</BirthDate></Person></Party>'),
        (5, '<Party id="P2"><PartyTypeCode>1</PartyTypeCode></Party>'),
    ]
    df = spark.createDataFrame(
        [("landing/cobalt/A_1_20260101-000000.xml", n, f, T0) for n, f in frags]
        + [("landing/cobalt/B_1_20260101-000000.xml", 1, frags[3][1], T0)],
        "file_name string, element_no long, fragment string, received_at timestamp",
    )
    pol = {r["element_no"]: r for r in read_xml_policies(df).collect()}
    assert set(pol) == {1, 2, 3}
    assert pol[1]["pol_number"] == "007" and pol[1]["policy_status"] == " Issued"
    assert pol[1]["party_id"] == "P1" and pol[1]["product_type"] is None and pol[3]["party_id"] is None
    parties = read_xml_parties(df).collect()
    assert len(parties) == 3
    resolved = {(r["source_file"], r["element_no"]): r for r in
                resolve_policy_party(read_xml_policies(df), read_xml_parties(df)).collect()}
    a = "landing/cobalt/A_1_20260101-000000.xml"
    assert resolved[(a, 1)]["last_name"] == "DOE" and resolved[(a, 2)]["last_name"] == "DOE"
    assert resolved[(a, 3)]["last_name"] is None
