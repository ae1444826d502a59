"""Tests for reading files, landing folders and documents. The malformed inputs are synthetic."""

import gzip
import random
from collections import Counter
from decimal import Decimal

import pytest
from quotelake.schemas import AMOUNT, FLOAT, INT, STANDARD_HEADER, build_schema
from quotelake.sources.documents import parse_documents, quarantine_malformed
from quotelake.sources.files import read_files
from quotelake.streaming.layers import start_raw_stream
from tests import builders
from tests.compare import collect_rows


def write_tree(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


@pytest.mark.parametrize(("file_format", "separator"), [("CSV", ","), ("TSV", "\t")])
def test_delimited_files_are_read_as_strings(spark, tmp_path, file_format, separator):
    content = 'a|b\n007|"two\nlines"\n"x|y"|"say \\"hi\\""\n\n""| é \nshort\n1|2|surplus\n'.replace(
        "|", separator
    )
    root = write_tree(tmp_path, {"f": content})
    records = read_files(spark, root, root, file_format)
    assert records.dtypes == [("a", "string"), ("b", "string")]
    expected = [
        (None, " é "),
        ("007", "two\nlines"),
        ("1", "2"),
        ("short", None),
        (f"x{separator}y", 'say "hi"'),
    ]
    assert collect_rows(records) == expected


def test_reader_options_allow_doubled_quotes(spark, tmp_path):
    root = write_tree(tmp_path, {"f.csv": 'a\n"p ""q"" r"\n'})
    assert collect_rows(
        read_files(spark, None, root, "CSV", escape='"', multiLine=False)
    ) == [('p "q" r',)]


def test_read_files_raises_on_mismatched_headers(spark, tmp_path):
    root = write_tree(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, root, f"{root}/*.csv", "CSV").collect()


def test_partition_values_stay_strings_and_session_config_is_preserved(spark, tmp_path):
    for day in ("01", "02"):
        spark.range(1).write.parquet(f"{tmp_path}/day={day}/hour=07")
    assert collect_rows(
        read_files(spark, str(tmp_path), f"{tmp_path}/day=02", "Parquet")
    ) == [(0, "02", "07")]
    assert (
        spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
        == "true"
    )


def count_padded_records(records):
    return Counter(
        (*fields, *[None] * len(STANDARD_HEADER))[: len(STANDARD_HEADER)]
        for fields in records
    )


def test_json_numbers_are_cast_from_original_literals(spark):
    bodies = [
        '{"hour": 1e1, "strike": 9999999999999999.99, "open": 1.00000005960464477539062501}',
        '{"note": "\\"hour\\": 5, \\\\", "hour": 7.9, "strike": "1.005", "open": "inf", "more": {"hour": 3}}',
    ]
    parsed = parse_documents(
        builders.documents(spark, *bodies),
        build_schema(hour=INT, strike=AMOUNT, open=FLOAT),
    )
    expected = [
        (1, None, Decimal("9999999999999999.99"), 1 + 2**-23),
        (2, 7, Decimal("1.01"), builders.INF),
    ]
    assert collect_rows(parsed) == expected


def test_documents_are_either_parsed_or_quarantined(spark, tmp_path):
    valid = [
        "{}",
        ' {"date": null}\n',
        '{"a": 1, "a": 2}',
        '{"tags": 5, "reviewed": "perhaps", "date": {"x": []}}',
    ]
    malformed = [
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{},{}",
        "{} x",
        "{}]",
        "{}] [",
        "{1: 2}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    malformed += [
        '{"a": [1,,2]}',
        '{"date": {"a" 1}}',
        '{"a": "\\q"}',
        '{"date": "line\nbreak"}',
    ]
    malformed += [
        '{"a": tru}',
        '{"a": -}',
        '{"hour":1},{"hour":2}]',
        '{"hour":1},null] junk',
    ]
    documents = builders.documents(spark, *valid, *malformed)
    assert collect_rows(parse_documents(documents).select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert quarantine_malformed(documents, f"{tmp_path}/malformed") == len(malformed)
    assert quarantine_malformed(documents, f"{tmp_path}/malformed") == 0
    assert {
        row.body for row in spark.read.parquet(f"{tmp_path}/malformed").collect()
    } == set(malformed)
