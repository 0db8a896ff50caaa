"""Hand-worked CSV lines, and checks that stop a run."""

import pytest

from sparkmart.operators import checks
from sparkmart.operators import clean as C
from tests.helpers import raw_df, raw_row

LINES = {  # made-up lines and their first four fields
    ",2024-01-02,C1,Mouse,Misc,Delhi,1,10.0,0,10.0,UPI": [None, "2024-01-02", "C1", "Mouse"],
    'O1,,"C,1","27"" TV, big",Misc,Delhi,1,10.0,0,10.0,UPI': ["O1", None, "C,1", '27" TV, big'],
    '"",2024-01-02,C1,,Misc,Delhi,1,10.0,0,10.0,': [None, "2024-01-02", "C1", None],
}


def test_failed_checks_stop_a_run(spark):
    rows = raw_df(spark, [raw_row("O1", region=None), raw_row("O2")])
    results = checks.check_not_null({"sales": (rows, ["order_id", "region"])})
    with pytest.raises(checks.ChecksFailed):
        checks.raise_on_failures(results)
    assert checks.raise_on_failures(results.where("column_name = 'order_id'")).count() == 1
