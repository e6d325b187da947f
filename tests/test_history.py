"""Status periods, silent policies, traced rows and closed cases against plain Python.  All rows are made up for the tests."""

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F
from feedwright.plans import cases
from feedwright.sources.manifest import file_date

REPORTS = "source_file string, row_no long, number string, raw_status string, match_key string, report_date date, newest boolean"


def made_up_reports(seed):
    chance = random.Random(seed)
    rows = []
    for n in range(400):
        day = chance.choice([None, *(dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(9))])
        rows.append((f"f{day}-{chance.randrange(2)}", n, chance.choice([f"N{k}" for k in range(12)] + ["MOON3", "Unknown", "UNKNOWN", "", None]),
                     chance.choice(["A", "B", None]), chance.choice([None, "k1", "k2", "k3"]), day, day == dt.date(2026, 1, 9)))
    return rows


def test_dates_in_file_names(spark):
    names = {("xml", "a/DM_5100_20260124-003000.xml"): dt.date(2026, 1, 24), ("delimited", "a/EP10_L_01242026_030015_0000.csv"): dt.date(2026, 1, 24),
             ("fixed_width", "20260101/Status_X.dat"): None, ("headerless", "a/H_7000_FULL_20261301.txt"): None}
    for (profile, name), day in names.items():
        assert spark.range(1).select(file_date(profile, F.lit(name))).first()[0] == day
