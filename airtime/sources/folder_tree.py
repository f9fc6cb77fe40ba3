"""Partition discovery: infer a table's partition columns from its directory structure."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import zip_longest
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql.types import DataType, DateType, IntegerType, StringType, StructType

from airtime.sources.catalog import NULL_PARTITION


@dataclass(frozen=True)
class FolderTree:
    """The partition schema (``levels``) under ``root`` and the path of each spec (``a=1/b=2``).

    A level whose directories all match ``name=value`` becomes the column ``name``. Any other level
    becomes ``partition_<depth>``, with the full directory name as its value. Partition columns
    deeper than a given directory are null for that directory.
    """

    root: str
    levels: StructType
    partitions: dict[str, str]

    @classmethod
    def of(cls, root: str, folders: Sequence[str], taken: Collection[str] = ()) -> Self:
        """Build a tree from ``folders`` relative to ``root``, avoiding ``taken`` column names."""
        paths = [folder.split("/") if folder else [] for folder in folders]
        schema, specs = StructType(), []
        for depth, dir_names in enumerate(zip_longest(*paths)):
            name, raw_values = _infer_partition_name(
                set(dir_names) - {None}, depth, [*taken, *schema.names]
            )
            data_type, values = _infer_partition_type(raw_values)
            schema.add(name, data_type)
            specs.append(
                [
                    f"{name}={quote(values.get(d, NULL_PARTITION), safe='')}"
                    for d in dir_names
                ]
            )
        partitions = {
            "/".join(spec): f"{root}/{folder}"
            for spec, folder in zip(zip(*specs), folders)
        }
        if specs and len(partitions) < len(folders):
            raise ValueError(f"Two folders under {root} stand for the same partition.")
        return cls(root, schema, partitions)


def _infer_partition_name(
    dir_names: set[str], depth: int, taken: Collection[str]
) -> tuple[str, dict[str, str]]:
    """Return a level's column name and its raw non-null values, keyed by directory name."""
    name = min(dir_names).partition("=")[0]
    is_valid_name = re.fullmatch(r"(?!partition_\d+$)[a-z]\w*", name.lower(), re.ASCII)
    raw_values = {d: d.removeprefix(f"{name}=") for d in dir_names}
    if (
        is_valid_name
        and name.lower() not in taken
        and all(v not in ("", d) for d, v in raw_values.items())
    ):
        return name.lower(), {
            d: unquote(v) for d, v in raw_values.items() if v != NULL_PARTITION
        }
    return f"partition_{depth}", {d: d for d in dir_names}


def _infer_partition_type(
    raw_values: dict[str, str],
) -> tuple[DataType, dict[str, str]]:
    """Return a partition column's inferred type and normalized values.

    Use integer or date if all values parse and remain distinct (03 and 3 would collide). Otherwise,
    fall back to string.
    """
    parsers = (
        (IntegerType(), r"[0-9]{1,9}", int),
        (DateType(), r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    )
    for data_type, pattern, parse in parsers:
        if raw_values and all(re.fullmatch(pattern, v) for v in raw_values.values()):
            try:
                values = {d: str(parse(v)) for d, v in raw_values.items()}
            except ValueError:
                continue
            if len(set(values.values())) == len(values):
                return data_type, values
    return StringType(), raw_values
