"""DuckDB SQL stating what some queries return, used to test them.

Each entry runs over the raw tables registered as views under their names.
"""

from emporia.operators import analysis_sql as A
from emporia.operators import behaviour_sql as B
from emporia.operators import profile_sql as P
from emporia.plans import warehouse_sql as W

ORACLES: dict[str, str] = {
}
