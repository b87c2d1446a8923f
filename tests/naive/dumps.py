"""Reference dump file parser that uses only the standard library."""

import bz2
import gzip
import re
from xml.etree import ElementTree


def records(file_row):
    """Split a ``dump_files`` row into ``(page_xml, closed)`` records."""
    decompress = {"gz": gzip.decompress, "bz2": bz2.decompress}.get(
        file_row["file_name"].rpartition(".")[2], bytes
    )
    chunks = re.split(
        r"(?=<page[>\x00-\x20])", decompress(file_row["file_bytes"]).decode()
    )[1:]
    return [
        ("".join(chunk.partition("</page>")[:2]), "</page>" in chunk)
        for chunk in chunks
    ]


def error(xml):
    """Return the record's validation error code, or None if it is valid."""
    if not xml:
        return "missing"
    try:
        ns = extract_text(ElementTree.fromstring(xml), "ns")
    except ElementTree.ParseError:
        return "bad_xml"
    return (
        None
        if re.fullmatch("[+-]?[0-9]+", ns) and -(2**31) <= int(ns) < 2**31
        else "bad_namespace"
    )


def extract_text(element, path):
    return "".join(text for node in element.findall(path) for text in node.itertext())


def parse_fields(xml):
    page = ElementTree.fromstring(xml)
    return {
        "title": extract_text(page, "title"),
        "ns": int(extract_text(page, "ns")),
        "text": extract_text(page, "revision/text"),
    }
