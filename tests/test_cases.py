"""Review cases for incomplete XML policies, on built tables (all rows invented for the test)."""

import datetime as dt

from feedwright.plans import cases

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_incomplete_policy_cases(spark, tmp_path):
    root = str(tmp_path)
    xml_file = "landing/cobalt/AG1_1_20260301-000000.xml"
    fragments = [
        # No person: incomplete, and its number matches no policy.
        (xml_file, 1, '<Policy><PolNumber>MOO777</PolNumber><PolicyStatus>issued</PolicyStatus>'
                      '<EffDate>2025-01-01</EffDate><Life><Coverage><LifeParticipant PartyID="P9"/></Coverage>'
                      '</Life></Policy>', T0),
        # Incomplete, matches policy 555 without its MOO prefix, and would change it.
        (xml_file, 2, '<Policy><PolNumber>MOO555</PolNumber><PolicyStatus>declined</PolicyStatus></Policy>', T0),
    ]
    _write(spark, root, "policy_xml", fragments,
           "file_name string, element_no long, fragment string, received_at timestamp")
    _write(spark, root, "feed_lines", [], "file_name string, line_no long, line string, received_at timestamp")
    _write(spark, root, "carriers", [("c0", "Cobalt Mutual", None), ("c1", "Cobalt Life Co", "c0")],
           "id string, name string, parent_id string")
    _write(spark, root, "policies",
           [("p1", "c1", "555", "k", 100.0, "Active", False, None, None, None)],
           "id string, carrier_id string, number string, match_key string, days_in_force double, status string, "
           "synced boolean, approval_date date, withdrawn_date date, termination_date date")
    _write(spark, root, "crm_entities",
           [("q2", "Queue", "Carrier Case Review"), ("q1", "Queue", "Carrier Case Review"),
            ("q0", "Queue", "carrier case review"), ("r1", "RecordType", "Policy Case "),
            ("r2", "RecordType", "Policy Case")],
           "id string, kind string, name string")
    got = cases.open_cases_for_incomplete_xml(spark, root).collect()
    assert len(got) == 1
    case = got[0]
    assert case["number"] == "MOO777" and case["element_no"] == 1
    assert (case["owner_id"], case["record_type_id"], case["status"]) == ("q1", "r2", "New")
    assert "Policy Number: MOO777" in case["description"] and "Last Name: Not specified" in case["description"]
    matched = {r["element_no"]: r for r in cases.match_incomplete_xml(spark, root).collect()}
    assert matched[2]["matched"] and matched[2]["id"] == "p1" and matched[2]["status"] == "Declined"
    assert not matched[1]["matched"] and matched[1]["id"] is None
