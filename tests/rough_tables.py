"""Build a dirty, skewed copy of the sample tables for testing. All added rows are synthetic."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns to skew: a third of each table's rows are assigned the same hot key.
_SKEWED_KEYS = {
    "voos_silver": ("id_empresa", "id_aerodromo_origem"),
    "voos_raw": ("id_basica", "dt_sistema"),
    "fato_voos": ("empresa_id",),
}
_UNCHANGED_TABLES = ("arquivos_csv", "dim_data", "dim_empresa", "dim_aeroporto")


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, adding exact duplicates, duplicates with random nulls, and hot-key rows."""
    rng = random.Random(11)
    for name, keys in _SKEWED_KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        duplicates = rng.sample(rows, len(rows) // 10)
        rows_with_nulls = [
            {
                column: None if rng.random() < 0.15 else value
                for column, value in row.items()
            }
            for row in rng.sample(rows, len(rows) // 4)
        ]
        rows += duplicates + rows_with_nulls
        hot_key = {key: rows[0][key] for key in keys}
        rows += [{**row, **hot_key} for row in rng.sample(rows, len(rows) // 2)]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    for name in _UNCHANGED_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
