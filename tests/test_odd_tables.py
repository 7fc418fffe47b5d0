"""Every job that has a plain-SQL statement of its result is checked on the
small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from cadence.plans import catalog, delivery, history, lineage, savings, schedule, sheets
from tests.conftest import data_root, duck
from tests.helpers import assert_same_rows

MODULES = (savings, schedule, catalog, lineage, history, delivery, sheets)
CASES = sorted(
    (module.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for module in MODULES for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)))
MODULE_OF = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}
#: Columns a SQL text does not restate (the A1 label is checked in test_sheets).
NOT_IN_SQL = {"range_extent": {"label"}}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("module,name", CASES)
def test_odd_tables_match_sql(spark, odd_dir, duck_odd, module, name):
    mod = MODULE_OF[module]
    df = getattr(mod, name)(spark, odd_dir)
    columns = [c for c in df.columns if c not in NOT_IN_SQL.get(name, ())]
    assert_same_rows(df, duck_odd, getattr(mod, name.upper() + "_SQL"), columns)
