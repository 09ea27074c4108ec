"""Reference readers that parse exports without Spark, used to verify ingestion results."""

import csv
import io
import zipfile
from collections import Counter

from shoptrail.schemas import EVENT_COLUMNS


def parse_csv_line(line):
    fields = [field or None for field in next(csv.reader([line]))]
    return tuple((fields + [None] * 9)[:9])


def read_archives_with_stdlib(archives):
    """Return the inventory and events of ``{key: bytes}`` archives, using only zipfile and csv."""
    inventory, events = [], []
    for key, content in archives.items():
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            members = [
                (e.filename, zip_file.read(e))
                for e in zip_file.infolist()
                if not e.is_dir()
            ]
        except (zipfile.BadZipFile, OSError, ValueError):
            inventory.append((key, None, None, "unreadable", None))
            continue
        for name, data in members:
            header, *lines = (
                data.decode("utf-8-sig", "replace").replace("\r\n", "\n").split("\n")
            )
            records = [parse_csv_line(line) for line in lines if line]
            if not name.endswith(".csv"):
                inventory.append((key, name, len(data), "not_csv", None))
            elif tuple(next(csv.reader([header]))) != EVENT_COLUMNS:
                inventory.append((key, name, len(data), "bad_header", None))
            else:
                inventory.append((key, name, len(data), "accepted", len(records)))
                events += records
    return Counter(inventory), Counter(events)
