"""Tests for process execution, cancellation and stored process definitions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, replace, xxhash64
from pyspark.sql.types import StructType

import loadwright as lw
from loadwright import Process, Run, Stage, Status, Step, TaskSet, control_tables
from loadwright.operators.tasks import load_status
from loadwright.plans.stored_process import set_status
from tests.helpers import assert_rows_equal, collect_log_events, make_dataframe

DEFINITION = """
<Definition><Process ID="7" Name="All" DefaultAllowTruncate="True">
  <ConnectionSet><FlatFileConnection key="files" FileName="X:\\elsewhere"/></ConnectionSet>
  <Variables><Variable Name="Bonus" DataType="Int32" Value="100"/><Variable Name="Top" DataType="Int64"/></Variables>
  <Step ID="5" Name="Before"><SQLTaskSet Name="S"><SQLTask Name="T" SQLStatement="never run"/></SQLTaskSet></Step>
  <Step ID="30" Name="Land">
    <DataFlowSet Name="Files" SourceConnection="files" SourceType="FlatFile" TargetType="Table"
                 ColumnDelimeter="Semicolon {;}" RowDelimeter="{LF}" IsColumnNamesInFirstDataRow="True"
                 TruncateOrDeleteBeforeInsert="Truncate">
      <DataFlow Name="Pay" SourceName="pay_@[Period].csv" TargetName="[stg].[Pay]"/>
    </DataFlowSet>
    <SQLTaskSet Name="Sql">
      <SetVariables><SetVariable SQLStatement="SELECT 0, max(id) FROM stg.Pay">
        <ResultSet VariableName="Top" Order="1"/></SetVariable></SetVariables>
      <SQLTask Name="Raise" SQLStatement="UPDATE stg.Pay SET pay = pay + @[Bonus] WHERE id &gt;= @[Top]"/>
    </SQLTaskSet>
    <DataFlowSet Name="Out" SourceType="Table" TargetType="TableStorage">
      <DataFlow Name="Store" SourceName="stg.Pay" TargetName="pay"/></DataFlowSet>
  </Step>
  <Step ID="20" Name="Left out"><SQLTaskSet Name="S"><SQLTask Name="T" SQLStatement="never run"/></SQLTaskSet></Step>
  <Step ID="10" Name="Copy">
    <DataFlowSet Name="In" SourceType="TableStorage" TargetType="Table">
      <DataFlow Name="Back" SourceName="Table=pay;PartitionKey=ab" TargetName="dw.Back"/></DataFlowSet>
    <DataFlowSet Name="Text" SourceType="SELECTSQL" TargetType="FlatFile" RunParallel="True">
      <DataFlow Name="Mapped" SourceName="SELECT * FROM stg.Pay" TargetName="mapped">
        <ColumnMapping><Mapping SourceColumn="pay" TargetColumn="small" TargetType="decimal(2)"/></ColumnMapping>
      </DataFlow>
    </DataFlowSet>
    <TableStorageSet Name="Keyed" SourceType="Table">
      <TableStorage TableName="ById" SourceName="stg.Pay" TargetName="by id" PartitionKey="id" RowKey="team"/>
    </TableStorageSet>
    <DataFlowSet Name="Books" SourceType="Table" TargetType="Excel">
      <DataFlow Name="Pay" SourceName="stg.Pay" TargetName="pay!Sheet"/></DataFlowSet>
    <DataFlowSet Name="List" SourceType="Table" TargetType="SPList">
      <DataFlow Name="Pay" SourceName="stg.Pay" TargetName="Pay"/></DataFlowSet>
    <PackageExecution Name="Child" PackageName="tidy up"/>
  </Step>
  <Step ID="40" Name="Later" TypeID="2">
    <SQLTaskSet Name="S"><SQLTask Name="T" SQLStatement="fails"/></SQLTaskSet>
  </Step>
</Process></Definition>
""".strip()


@pytest.fixture
def definitions(spark):
    definition_data = {
        "process_id": 7,
        "process_name": "All",
        "xml_body": DEFINITION,
        "doc_type": 0,
    }
    return make_dataframe(spark, control_tables.DEFINITIONS_SCHEMA, **definition_data)


@pytest.fixture
def requests(spark, warehouse):
    option_xml = '<Request><Process ID="7"><Steps UsageType="EXCLUDE"><StepID>20</StepID></Steps></Process></Request>'
    request_data = {
        "queue_id": [3, 4],
        "start_step_id": [10, 40],
        "calendar_year": 2024,
        "calendar_month": 0,
    }
    table = warehouse.table("run_requests")
    request_data |= {"process_id": 7, "process_option": option_xml, "request_status": 0}
    table.append(
        make_dataframe(spark, control_tables.RUN_REQUESTS_SCHEMA, **request_data)
    )
    return table


def test_request_runs_selected_steps_in_document_order(
    warehouse, definitions, requests, tmp_path
):
    (tmp_path / "pay_202401.csv").write_text("team;id;pay\nabc;1;10\nab;2;50\ncd;x;0\n")
    columns = [
        lw.column("team", "string", width=2),
        lw.column("id", "int"),
        lw.column("pay", "int"),
    ]
    warehouse.table("stg.Pay").ensure(StructType(columns))
    target_table = warehouse.table("dw.Back").ensure("row_key string, pay bigint")
    warehouse.routines["tidy up"] = lambda _: None

    run = lw.run_request(warehouse, requests, definitions, 3, {"files": str(tmp_path)})

    assert_rows_equal(target_table.read(), [("1", 10), ("2", 150)])
    status_df = load_status(warehouse.log(), requests.read(), definitions).orderBy(
        "start_log_id"
    )
    assert [
        (row.process_step, row.status, row.source_rows, row.target_rows)
        for row in status_df.collect()
    ] == [
        ("All_PackageExecution", "Failed", 0, 0),
        ("Land_Files_Pay", "Failed", 3, 2),
        ("Land_Files_Pay_Truncate", "Finished", 0, 0),
        ("Land_Sql_Raise", "Finished", 0, 0),
        ("Land_Out_Store", "Finished", 2, 2),
        ("Copy_In_Back", "Finished", 2, 2),
        ("Copy_Text_Mapped", "Failed", 2, 1),
        ("Copy_Keyed_ById", "Finished", 2, 2),
        ("Copy_Books_Pay", "Finished", 2, 2),
        ("Copy_List_Pay", "Finished", 2, 2),
        ("Copy_Child", "Finished", 0, 0),
    ]
    assert run.status is Status.FAILED
    [rejects_dir] = warehouse.export("rejects_3").parts
    assert {"flow=Land_Files_Pay", "flow=Copy_Text_Mapped"} <= set(
        warehouse.files.names(rejects_dir)
    )
    assert_rows_equal(
        requests.read().select("queue_id", "request_status"), [(3, 2), (4, 0)]
    )


def test_error_marks_request_failed_and_retry_continues_log_ids(
    warehouse, definitions, requests
):
    for _ in range(2):
        with pytest.raises(lw.LoadError, match="not a supported statement"):
            lw.run_request(warehouse, requests, definitions, 4)
    assert_rows_equal(
        requests.read().select("queue_id", "request_status"), [(3, 0), (4, 4)]
    )
    assert collect_log_events(warehouse, "queue_id", "log_id") == [
        (4, log_id) for log_id in range(1, 9)
    ]


def test_run_stops_when_request_is_marked_stopped(
    spark, warehouse, definitions, requests
):
    concurrent_writer = lw.Warehouse(spark, warehouse.root).table("run_requests")
    warehouse.routines["halt"] = lambda _: set_status(
        concurrent_writer, 4, Status.STOPPED
    )
    two_task_xml = replace(
        "xml_body",
        lit('"fails"'),
        lit('"CALL halt"/><SQLTask Name="U" SQLStatement="fails"'),
    )
    run = lw.run_request(
        warehouse, requests, definitions.withColumn("xml_body", two_task_xml), 4
    )
    assert (run.status, [task.name for task in run.tasks]) == (
        Status.STOPPED,
        ["Later_S_T"],
    )
    assert_rows_equal(
        requests.read().select("queue_id", "request_status"), [(3, 0), (4, 3)]
    )


def test_variable_declarations_and_assignments_apply_in_document_order(warehouse):
    def declare_variable(value):
        return f'<Variables><Variable Name="N" DataType="Int32" Value="{value}"/></Variables>'

    double_xml = """<SetVariables><SetVariable SQLStatement="SELECT 2 * @[N]"><ResultSet VariableName="N"/></SetVariable>
                </SetVariables>"""
    task_xml = '<SQLTask SQLStatement="CALL note(@[N])"/>'
    task_set_xml = f"<SQLTaskSet>{task_xml}</SQLTaskSet>"
    definition = f"""<Definition><Process>{declare_variable(1)}
        <Step ID="1">{task_set_xml}{double_xml}{task_set_xml}{declare_variable(10)}
            <SQLTaskSet RunParallel="True">{task_xml}{double_xml}{task_xml}</SQLTaskSet></Step>
        <Step ID="2">{declare_variable(500)}</Step>{double_xml}<Step ID="3">{task_set_xml}</Step></Process></Definition>"""
    recorded_values = []
    warehouse.routines["note"] = lambda _, value: recorded_values.append(value)
    assert (
        lw.read_process(definition).only({1, 3}).run(warehouse).status
        is Status.FINISHED
    )
    assert recorded_values == [1, 2, 10, 20, 40]


def test_undeclared_connection_fails_run_before_any_task_starts(
    spark, warehouse, definitions, requests
):
    warehouse.table("t").append(spark.range(2))
    task_sets_xml = """<SQLTaskSet><SQLTask SQLStatement="DELETE FROM t WHERE id = 0"/></SQLTaskSet>
              <SQLTaskSet TargetConnection="typo"><SQLTask SQLStatement="DELETE FROM t"/></SQLTaskSet>"""
    xml_body = lit(
        f'<Definition><Process><Step ID="40">{task_sets_xml}</Step></Process></Definition>'
    )
    with pytest.raises(lw.LoadError, match="undeclared connection: 'typo'"):
        lw.run_request(
            warehouse, requests, definitions.withColumn("xml_body", xml_body), 4
        )
    assert warehouse.table("t").read().count() == 2
    assert collect_log_events(warehouse) == [
        ("All_PackageExecution", 1, 0),
        ("All_PackageExecution", 4, 0),
    ]
    assert_rows_equal(
        requests.read().select("queue_id", "request_status"), [(3, 0), (4, 4)]
    )


def test_utf16_file_flow_preserves_encoding_and_header(warehouse, tmp_path):
    (tmp_path / "in.txt").write_bytes('a;b\r\n"x;📦";\r\nshort\r\n'.encode("utf-16"))
    flows_xml = """<DataFlowSet SourceConnection="files" SourceType="FlatFile" TargetType="FlatFile" UniCode="True"
                            ColumnDelimeter=";" IsColumnNamesInFirstDataRow="True">
               <DataFlow SourceName="in.txt" TargetName="out"/></DataFlowSet>"""
    definition = (
        f'<Definition><Process><Step ID="1">{flows_xml}</Step></Process></Definition>'
    )
    lw.read_process(definition, {"files": str(tmp_path)}).run(warehouse)
    [output_file] = Path(warehouse.export("out").parts[0].removeprefix("file:")).glob(
        "part-*"
    )
    assert output_file.read_bytes() == b"\xff\xfe" + 'a;b\r\n"x;📦";\r\n'.encode(
        "utf-16-le"
    )
    assert_rows_equal(
        warehouse.rejects().select("raw_text", "reason"), [("short", "shape")]
    )


def test_steps_are_selected_by_stage_and_start_step():
    steps = [
        Step(30, "c", []),
        Step(10, "a", []),
        Step(25, "w", [], Stage.WAREHOUSE),
        Step(20, "b", []),
    ]
    process = Process("P", steps)
    assert [step.name for step in process.starting_at(20).steps] == ["c", "b"]
    assert [step.name for step in process.stage("WareHouse").steps] == ["w"]
    with pytest.raises(lw.LoadError):
        process.starting_at(11)


def test_stop_cancels_long_running_write(spark, warehouse):
    table = warehouse.table("t").ensure("id bigint")
    slow_source = lw.FrameSource(spark.range(10**15).filter(xxhash64("id") == 1))
    process = Process(
        "P",
        [
            Step(
                1,
                "A",
                [TaskSet("B", [lw.Flow("C", slow_source, lw.TableTarget("t"))] * 2)],
            )
        ],
    )
    run = process.run(
        warehouse,
        should_stop=lambda run: any(task.folder for task in run.tasks),
        poll_seconds=0.3,
    )
    assert run.status is Status.STOPPED and table.parts == []
    assert collect_log_events(warehouse)[1:] == [
        ("A_B_C", 1, 0),
        ("A_B_C", 3, 0),
        ("P_PackageExecution", 3, 0),
    ]


def test_log_events_are_visible_while_run_is_in_progress(spark, warehouse):
    concurrent_reader = lw.Warehouse(spark, warehouse.root)
    with Run(warehouse, "P") as run:
        with run.task("Done") as task:
            task.source_rows = task.loaded_rows = 5
        with run.task("Open"):
            assert collect_log_events(concurrent_reader)[1:] == [
                ("Done", 1, 5),
                ("Done", 2, 5),
                ("Open", 1, 0),
            ]
    assert len(collect_log_events(concurrent_reader)) == 6
    assert warehouse.files.names(warehouse.journal_folder) == []
