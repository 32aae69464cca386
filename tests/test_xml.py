"""Tests comparing XML parsing with Python's parser, using synthetic and deliberately corrupted documents."""

import random
from xml.sax.saxutils import escape

import pytest
from pyspark.sql.functions import col, expr, lit

from loadwright.functions.options import format_chain, parse_chain
from loadwright.functions.properties import decode_properties
from loadwright.functions.xml import is_well_formed
from loadwright.operators.coverage import explode_options
from loadwright.operators.definitions import (
    extract_paths,
    filter_xml_steps,
    read_definition_files,
    explode_steps,
)
from loadwright.operators.rejects import rejected_rows
from loadwright.sources.list_pages import parse_list_pages
from tests import models
from tests.helpers import assert_rows_equal

ENTITY_XML = """<?xml version="1.0"?><entry><!-- <d:Old m:null="true"> --><Content><m:properties><d:No/></m:properties>
</Content><content><m:properties><d:Old>k\x7fept</d:Old><d:A m:type='Edm.Int32' >1</d:A><d:a m:NULL="true"> </d:a>
<d:B m:null="TRUE" m:type = "Edm.Guid"/>
<d:C m:type="Edm.Decimal">x<!--c-->&amp;lt;&#13;\r\n<![CDATA[<d:C>&</d:C>]]></d:C>
<d:Größe m:type="\x7f"></d:Größe>
<d:A m:null="false">2</d:A></m:properties></content><d:Outside>3</d:Outside></entry>"""

DEFINITION_XML = """<Definition><Process><!-- <Step ID="5"/> --><Step id="1" ID=" 20 " NAME="n" Name="a name='x' &gt; b"/>
<step ID="30"/><Step ID='1.5' TypeID="x" typename="t"><Step ID="99"/></Step><Step TypeName="" ID="20" TypeID="7"/>
</Process><Process><Step ID="10" Name="&#9;é"></Step></Process></Definition>"""

REQUEST_XML = """<Request><Process ID="7"><Steps UsageType="a&quot;b"><StepID> 1 </StepID><StepID/><stepid>2</stepid>
<StepID>3000000000</StepID></Steps><Steps><StepID>4</StepID></Steps></Process><Process ID="x"><Steps><StepID>5</StepID>
</Steps></Process><Process/><Process ID="8"><Steps/></Process></Request>"""


def variants(text):
    rng = random.Random(3)
    start = text.find("?>") + 1

    def make_corrupted_variant():
        position = rng.randrange(start + 1, len(text))
        inserted = rng.choice(["", "", " ", "<", ">", "&", '"', "/", "X"])
        return text[:position] + inserted + text[position + rng.randrange(2) :]

    case_swapped = [
        text[:i] + text[i].swapcase() + text[i + 1 :] for i in range(start, len(text))
    ]
    edge_cases = [
        text + "\n<!-- end -->",
        text + "junk",
        text * 2,
        text[:-1],
        text[: len(text) // 2],
        "",
        "<other/>",
        None,
    ]
    return list(
        enumerate(
            [
                text,
                *edge_cases,
                *case_swapped,
                *(make_corrupted_variant() for _ in range(1500)),
            ]
        )
    )


def test_decode_properties_matches_reference_model(spark):
    payloads = variants(ENTITY_XML)
    df = spark.createDataFrame(payloads, "id int, payload string")
    for payload, properties in df.select(
        "payload", decode_properties(col("payload"))
    ).collect():
        decoded = (
            None
            if properties is None
            else {name: (type_name, text) for name, type_name, text in properties}
        )
        assert decoded == models.properties(payload), payload


def test_definition_parsing_matches_reference_model(spark):
    documents = variants(DEFINITION_XML)
    df = spark.createDataFrame(documents, "process_id int, xml_body string")
    expected = [
        (
            process_id,
            step_no,
            models.integer(step.get("ID"), 32),
            step.get("Name"),
            (
                1
                if models.integer(step.get("TypeID")) is None
                else models.integer(step.get("TypeID"))
            ),
            step.get("TypeName", "Staging"),
        )
        for process_id, text in documents
        for step_no, step in enumerate(
            models.elements(text, "Definition/Process/Step"), start=1
        )
    ]
    assert_rows_equal(
        explode_steps(df.selectExpr("*", "'p' process_name", "0 doc_type")).drop(
            "process_name"
        ),
        expected,
    )
    well_formed = [
        (process_id, models.xml(text) is not None) for process_id, text in documents
    ]
    assert_rows_equal(
        df.select("process_id", is_well_formed(col("xml_body"))), well_formed
    )


def test_option_steps_match_reference_model_and_round_trip(spark):
    options = variants(REQUEST_XML)
    df = spark.createDataFrame(options, "queue_id int, process_option string")
    expected = [
        (
            queue_id,
            models.integer(process.get("ID")),
            steps.get("UsageType"),
            models.integer(step_element.text, 32),
        )
        for queue_id, text in options
        for process in models.elements(text, "Request/Process")
        for steps in process.findall("Steps")
        for step_element in steps.findall("StepID")
    ]
    assert_rows_equal(
        explode_options(df).drop("entry_no"),
        [row for row in expected if None not in (row[1], row[3])],
    )
    chains = df.select(parse_chain(col("process_option")).alias("chain"))
    assert all(
        row[0] == row[1]
        for row in chains.select(
            "chain", parse_chain(format_chain(col("chain")))
        ).collect()
    )


def test_filter_xml_steps_keeps_first_element_per_requested_step(spark):
    text = """<P><!--<Step ID="1"/>--><Step TypeID="1" ID='2' N="/>"><Steps/></Step> <Step ID="1"/><Step ID="2"/></P>"""
    pruned = spark.range(1).select(filter_xml_steps(lit(text), lit([2]))).first()[0]
    assert pruned == """<P><Step TypeID="1" ID='2' N="/>"><Steps/></Step> </P>"""


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('\N{BYTE ORDER MARK}<r><a/><a n="4"/><a n="5"/></r>', 4),
        ('<r><a n="x"/><a n="5"/></r>', None),
        ('<r><a n="4"/>', None),
        ('<!DOCTYPE r [<!ENTITY e "4">]><r><a n="&e;"/></r>', None),
    ],
)
def test_extract_paths_returns_first_match(spark, text, expected):
    documents = spark.range(1).select(lit(text).alias("xml_body"))
    assert extract_paths(documents, {"n": ("/r/a/@n", "int")}).first().n == expected


def test_very_long_values_are_not_truncated(spark):
    text = "a<b> 📦\n" * 300_000
    escaped = escape(text, {"\n": "&#10;"})
    payload = f"<entry><content><m:properties><d:Long>{escaped}</d:Long></m:properties></content></entry>"
    page = f'<listitems><rs:data><z:row ows_long="" ows_Long="{escaped}"/></rs:data></listitems>'
    df = spark.createDataFrame(
        [(payload, "p", page.encode())], ["payload", "file_path", "file_bytes"]
    )
    assert (
        df.select(decode_properties(col("payload"))[0]["text_value"]).first()[0] == text
    )
    assert parse_list_pages(df, ["Long"]).first().field_values[0].value == text
    corrupted = df.withColumn(
        "file_bytes", expr("binary(replace(string(file_bytes), '&gt;', '&no;'))")
    )
    assert_rows_equal(
        rejected_rows(parse_list_pages(corrupted, ["Long"])).select("source", "reason"),
        [("p", "unreadable")],
    )


def test_documents_with_very_long_attributes_are_read(spark):
    name = 'a "b" \\ 📦>' * 300_000
    long_attr = f"Name='{escape(name)}'"
    attr_like_text = 'x="' + "y" * 600_000 + '"'
    definition = f'<Definition><Process ID="7" Name="P"><Step ID="1" {long_attr}/><Step ID="2"/></Process></Definition>'
    option = f'<Request {long_attr}><Process ID="7"><Steps UsageType="END"><StepID>2</StepID></Steps></Process></Request>'
    payload = f"<entry {long_attr}><content><m:properties><d:A>{attr_like_text}</d:A></m:properties></content></entry>"
    df = spark.createDataFrame(
        [(definition, option, payload)], ["xml_body", "process_option", "payload"]
    )
    df = df.selectExpr(
        "*", "7 process_id", "'P' process_name", "0 doc_type", "1 queue_id"
    )
    assert_rows_equal(
        explode_steps(df).select("step_id", col("step_name") == name),
        [(1, True), (2, None)],
    )
    assert extract_paths(df, {"id": ("/Definition/Process/@ID", "int")}).first().id == 7
    files = df.selectExpr(
        "'f' file_path", "NULL modified_at", "binary(xml_body) file_bytes"
    )
    assert_rows_equal(
        read_definition_files(files).select("process_id", "_fault"), [(7, None)]
    )
    assert_rows_equal(explode_options(df).select("usage_type", "step_id"), [("END", 2)])
    assert (
        df.select(decode_properties(col("payload"))[0]["text_value"]).first()[0]
        == attr_like_text
    )
