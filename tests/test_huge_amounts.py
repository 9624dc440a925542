"""Check that jobs handle extreme monetary amounts without failing. The amounts are synthetic."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wardlens.plans.catalog import JOBS
from wardlens.session import run_concurrently

AMOUNT_COLUMNS = {
    "encounters": ["total_charges"],
    "claims": ["claim_amount", "paid_amount"],
}
HUGE_AMOUNTS = (6e16, 6e16, 3.4e38)
# Maps each job to an output column that holds a monetary total.
TOTAL_COLUMN_BY_JOB = {
    "network_kpis": "total_billed",
    "payer_financial_report": "total_collected",
    "revenue_cycle": "total_paid",
    "revenue_leakage": "total_charges",
    "diagnosis_burden": "total_charges",
    "readmission_chains": "chain_charges",
    "patient_encounter_rollup": "total_charges",
    "features_stay": "claim_total_amount",
}


@pytest.fixture(scope="module")
def results(spark, small_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("huge")
    for path in Path(small_tables).glob("*.parquet"):
        shutil.copyfile(path, folder / path.name)
    for name, columns in AMOUNT_COLUMNS.items():
        table = pq.read_table(folder / f"{name}.parquet")
        rows = table.to_pylist()
        for i, row in enumerate(rows[::5]):
            row.update(dict.fromkeys(columns, HUGE_AMOUNTS[i % len(HUGE_AMOUNTS)]))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    outputs = run_concurrently(
        spark,
        lambda name: JOBS[name](spark, str(folder)).toArrow(),
        TOTAL_COLUMN_BY_JOB,
    )
    return dict(zip(TOTAL_COLUMN_BY_JOB, outputs, strict=True))


@pytest.mark.parametrize("name, column", TOTAL_COLUMN_BY_JOB.items())
def test_totals_include_largest_amount(results, name, column):
    assert max(results[name][column].drop_null().to_pylist()) > 3e38
