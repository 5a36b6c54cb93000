"""Packaged web archives: written with the standard zipfile module, read back in place."""

import base64
import gzip
import hashlib
import json
import zipfile

import pytest

from daytally.llm.web_archives import list_archives, read_web_archives


def record(name, payload, kind="response", compressed=True, **fields):
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if kind == "revisit" else payload) if kind != "warcinfo" else payload
    content = "text/plain" if kind == "warcinfo" else "application/http;msgtype=response"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "Content-Type": content, "WARC-Payload-Digest": digest}
    head |= {k.replace("_", "-"): v for k, v in fields.items()}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    data = f"WARC/1.1\r\n{lines}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(data) if compressed else data


def package(path, warcs, indexed=True, index_name="indexes/index.cdx", method=zipfile.ZIP_STORED, comment=b""):
    lines = []
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        for name, records in warcs.items():
            z.writestr(f"archive/{name}", b"".join(records), method)
            at = 0
            for r in records:
                lines.append("com,example)/ 2024 " + json.dumps({"offset": str(at), "length": len(r), "filename": name}))
                at += len(r)
        if indexed:
            text = "\n".join(reversed(lines)).encode()
            z.writestr(index_name, gzip.compress(text) if index_name.endswith(".gz") else text)
        z.comment = comment
    return str(path)


PAYLOADS = [b"", b"<html>one</html>", b"\r\n\r\n" * 3, bytes(range(256)) * 40_000, "é".encode()]


def expected(name):
    return [(f"{name}{i}", "response", p, len(p), hashlib.sha1(p).hexdigest(), True) for i, p in enumerate(PAYLOADS)]


def read(archives):
    columns = ("record_id", "record_type", "payload", "payload_bytes", "payload_digest", "intact")
    rows = [tuple(r[c] for c in columns) for r in read_web_archives(archives).collect()]
    return sorted((i, t, p if p is None else bytes(p), *rest) for i, t, p, *rest in rows)


def responses(name, **kwargs):
    return [record(f"{name}{i}", p, **kwargs) for i, p in enumerate(PAYLOADS)]


def test_records_of_all_kinds_of_packages(spark, tmp_path, monkeypatch):
    package(tmp_path / "a.wacz", {"x.warc.gz": responses("a"), "y.warc": responses("b", compressed=False)})
    package(tmp_path / "b.wacz", {"x.warc.gz": responses("c")}, index_name="indexes/index.cdx.gz", comment=b"PK\x05\x06" + b"-" * 30)
    package(tmp_path / "c.wacz", {"x.warc.gz": responses("d"), "y.warc": responses("e", compressed=False)}, indexed=False)
    package(tmp_path / "none.wacz", {})
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    package(tmp_path / "large.wacz", {"x.warc.gz": responses("f")})
    assert b"PK\x06\x06" in (tmp_path / "large.wacz").read_bytes()
    (tmp_path / "other.txt").write_text("not listed")
    assert read(list_archives(spark, str(tmp_path))) == [row for name in "abcdef" for row in expected(name)]


def test_revisits_damage_and_odd_rows(spark, tmp_path):
    page = b"same page"
    broken = record("broken", page, WARC_Payload_Digest="sha1:" + "0" * 40)
    silent = record("silent", page, WARC_Payload_Digest=None)
    records = [record("info", b"software", "warcinfo"), record("again", page, "revisit", WARC_Refers_To="first"), broken, silent]
    path = package(tmp_path / "a.wacz", {"x.warc.gz": records})
    rows = spark.createDataFrame([(path, 1), (None, 2), (path, 3)], "path string, offset int")
    sha = hashlib.sha1(page).hexdigest()
    info = ("info", "warcinfo", b"software", 8, hashlib.sha1(b"software").hexdigest(), True)
    want = [("again", "revisit", None, 9, sha, None), ("broken", "response", page, 9, sha, False), info, ("silent", "response", page, 9, sha, None)]
    assert read(rows) == [row for row in want for _ in range(2)]
    assert {r["refers_to"] for r in read_web_archives(rows).collect()} == {None, "first"}
    assert read(rows.where("false")) == []


def test_unreadable_packages_fail_with_their_path(spark, tmp_path):
    (tmp_path / "text.wacz").write_text("no package")
    packed = package(tmp_path / "packed.wacz", {"x.warc.gz": responses("a")}, method=zipfile.ZIP_DEFLATED)
    for path, reason in ((str(tmp_path / "text.wacz"), "not a ZIP file"), (packed, "compressed by the package")):
        with pytest.raises(Exception, match=f"{path}.*{reason}"):
            read(spark.createDataFrame([(path,)], "path string"))
