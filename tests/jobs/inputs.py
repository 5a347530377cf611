"""Helpers that write dataset tables in the jobs' input file formats without using Spark."""

import csv
import gzip

import pyarrow.parquet as pq

from mastgrid.schemas import TOWER_HEADER, TOWER_COLUMN_TYPES


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def towers_csv(data_dir, path, columns=tuple(TOWER_COLUMN_TYPES)):
    header_by_column = dict(zip(TOWER_COLUMN_TYPES, TOWER_HEADER.split(",")))
    non_finite_literals = {"nan": "NaN", "inf": "Inf"}
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(header_by_column[name] for name in columns)
        for row in read_rows(data_dir, "towers"):
            writer.writerow(
                non_finite_literals.get(repr(row[name]), row[name]) for name in columns
            )
    return str(path)


def write_gzip_dump(data_dir, path, header=()):
    lines = [*header, *(row["csv_line"] for row in read_rows(data_dir, "tower_dump"))]
    with gzip.open(path, "wt", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)
    return str(path)
