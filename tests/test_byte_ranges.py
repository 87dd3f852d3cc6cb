import os
import tempfile

from kiln.sources.byte_ranges import range_checksum_job, range_checksums, read_byte_ranges


def _xor(data: bytes) -> int:
    x = 0
    for b in data:
        x ^= b
    return x


def test_ranges_split_into_chunks_match_brute_force(spark):
    folder = tempfile.mkdtemp(prefix="kiln-ranges-")
    data = bytes((i * 37 + 11) % 256 for i in range(1000))
    with open(os.path.join(folder, "a.bin"), "wb") as f:
        f.write(data)
    ranges = [(1, "/a.bin", 0, 1000), (2, "/a.bin", 990, 50), (3, "/a.bin", 1000, 5), (4, "/a.bin", 10, 0),
              (5, "/a.bin", -1, 5), (6, "/a.bin", None, 5), (7, "/missing.bin", 0, 5), (8, "/a.bin", 3, 333), (9, "/a.bin", 5, -4)]
    manifest = spark.createDataFrame(ranges, "range_id bigint, path string, byte_offset bigint, byte_length int")
    got = {r.range_id: (r.checksum, r.bits) for r in range_checksums(manifest, folder, chunk_bytes=7).collect()}
    for rid, path, off, length in ranges:
        if off is None or off < 0 or path == "/missing.bin":
            assert got[rid] == (None, None)
        else:
            want = _xor(data[off : off + max(length, 0)])
            assert got[rid] == (want, format(want, "08b"))


def test_single_range_job(spark):
    folder = tempfile.mkdtemp(prefix="kiln-ranges-")
    path = os.path.join(folder, "b.bin")
    with open(path, "wb") as f:
        f.write(b"\x01\x02\x04\x08")
    row = range_checksum_job(spark, path, 1, 2).collect()[0]
    assert (row.checksum, row.bits) == (6, "00000110")


def test_pieces_join_to_their_range(spark, tmp_path):
    data = bytes((i * 31 + 7) % 256 for i in range(500))
    (tmp_path / "a").write_bytes(data)
    ranges = {1: ("/a", 0, 500), 2: ("/a", 490, 50), 3: ("/a", 3, 1), 4: ("/a", 500, 5), 5: ("/a", None, 5), 6: ("/no", 0, 5), 7: ("/a", 5_000_000_000, 5), 8: ("/a", 7, 0)}
    manifest = spark.createDataFrame([(i, *r) for i, r in ranges.items()], "range_id bigint, path string, byte_offset bigint, byte_length int")
    pieces = sorted(read_byte_ranges(manifest, str(tmp_path), piece_bytes=6, chunk_bytes=20).collect())
    for i in (1, 2, 3):
        own = [p for p in pieces if p.range_id == i]
        start = ranges[i][1]
        assert b"".join(bytes(p.content) for p in own) == data[start : start + ranges[i][2]]
        assert [(p.piece, p.piece_offset, p.piece_length) for p in own] == [(n, start + 6 * n, len(p.content)) for n, p in enumerate(own)]
        assert all(p.piece_length == 6 for p in own[:-1])
    assert {p.range_id for p in pieces} == {1, 2, 3}
