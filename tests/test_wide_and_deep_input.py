"""Inputs wider and deeper than usual lose nothing.  All rows are made up for the tests."""

import pytest

from feedwright.operators.opportunities import removed_ids
from feedwright.sources.landing import read_delimited, read_xml_policies


def test_a_header_column_after_the_32nd_is_read(spark):
    header = ",".join([f"X{i}" for i in range(33)] + ["UMID"])
    data = ",".join(["v"] * 33 + ["007"])
    name = "landing/brightwell/EP10_a_01022026_000000_1.csv"
    lines = spark.createDataFrame([(name, 1, header), (name, 2, data)], "file_name string, line_no long, line string")
    assert [r.umid for r in read_delimited(lines).collect()] == ["007"]


def test_nested_fields_and_a_participant_of_a_later_coverage(spark):
    text = ("<Policy><Detail><PolNumber>007</PolNumber></Detail><Life><Coverage/>"
            '<Coverage><LifeParticipant PartyID="p2"/></Coverage></Life></Policy>')
    rows = spark.createDataFrame([("f.xml", 1, text)], "file_name string, element_no long, fragment string")
    found = read_xml_policies(rows).first()
    assert (found.pol_number, found.party_id, found.plan_name) == ("007", "p2", None)


def test_a_chain_is_followed_to_its_end_and_a_cycle_ends(spark, tmp_path):
    links = [("0", "11")] + [(str(i), str(i - 1)) for i in range(1, 12)] + [("free", None)]
    rows = spark.createDataFrame(links, "id string, parent_id string")
    gone = removed_ids(rows, rows.filter("id = '0'"), spark, f"file://{tmp_path}/work")
    assert {r.id for r in gone.collect()} == {str(i) for i in range(12)}


def test_a_malformed_fragment_has_no_values_and_spares_its_neighbours(spark):
    # Fragments are made up; three of them are broken on purpose.
    good = "<Policy><PolNumber>A&amp;1</PolNumber><Deep><PlanName a='b'>Plan &lt;x&gt;</PlanName></Deep></Policy>"
    broken = ["<Policy><PolNumber>B2</PolNumber><Deep><PlanName>P</Deep></Policy>", "<Policy><PolNumber>C3", "<Policy a='1' a='2'><Deep><PlanName>x</PlanName>&nope;</Deep></Policy>"]
    rows = [("landing/cobalt/x.xml", n, f) for n, f in enumerate([good, *broken, good])]
    found = read_xml_policies(spark.createDataFrame(rows, "file_name string, element_no long, fragment string")).orderBy("element_no").collect()
    assert [(r["pol_number"], r["plan_name"]) for r in found] == [("A&1", "Plan <x>"), (None, None), (None, None), (None, None), ("A&1", "Plan <x>")]
