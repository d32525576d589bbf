"""The stays export reader keeps ids as exact text and checks the header."""

import os
import tempfile
from collections import Counter

import pytest

from rankprep.sources.stays_csv import read_stays_csv


def write(text):
    folder = tempfile.mkdtemp(prefix="stays-csv-")
    with open(os.path.join(folder, "export.csv"), "w") as handle:
        handle.write(text)
    return folder


def test_ids_stay_exact_text_and_empty_fields_are_null(spark):
    # Made-up ids of 19 and 18 digits, too long for a double to hold exactly.
    folder = write("voyagercityid,hotel,confirmedbookings\n"
                   "8000000000000000001,100000000000000001,12\n"
                   ",100000000000000002,\n"
                   "8000000000000000001,100000000000000001,12\n"
                   "0800000000000000003,100000000000000003,-1\n")
    rows = Counter(tuple(r) for r in read_stays_csv(spark, folder).collect())
    assert rows == Counter([("8000000000000000001", "100000000000000001", 12),
                           (None, "100000000000000002", None),
                           ("8000000000000000001", "100000000000000001", 12),
                           ("0800000000000000003", "100000000000000003", -1)])


def test_missing_header_column_fails(spark):
    folder = write("voyagercityid,confirmedbookings\n8000000000000000001,12\n")
    with pytest.raises(Exception):
        read_stays_csv(spark, folder).collect()
