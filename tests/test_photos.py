import os
import struct

from quarry.sources.photos import read_photo_metadata, read_tags


def _tiny_jpeg(make: bytes) -> bytes:
    # a made-up minimal JPEG for the test: one EXIF directory holding the camera make
    ifd = struct.pack("<H", 1) + struct.pack("<HHII", 0x010F, 2, len(make) + 1, 26) + struct.pack("<I", 0)
    tiff = b"II*\0" + struct.pack("<I", 8) + ifd + make + b"\0"
    app1 = b"Exif\0\0" + tiff
    sof = struct.pack(">BHHB", 8, 20, 30, 1) + b"\x01\x11\x00"
    return (b"\xff\xd8\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1
            + b"\xff\xc0" + struct.pack(">H", len(sof) + 2) + sof + b"\xff\xd9")


def test_read_tags_and_damaged_files(spark, workdir):
    data = _tiny_jpeg(b"Acme")
    tags = read_tags(data)
    assert tags["make"] == "Acme" and tags["width"] == 30 and tags["height"] == 20 and tags["latitude"] is None
    os.makedirs(f"{workdir}/a/b")
    with open(f"{workdir}/a/one.jpg", "wb") as fh:
        fh.write(data)
    with open(f"{workdir}/a/b/two.JPG", "wb") as fh:
        fh.write(data[:40])                      # cut short
    with open(f"{workdir}/a/b/notes.txt", "w") as fh:
        fh.write("not a photo")
    rows = {os.path.basename(r.path): r for r in read_photo_metadata(spark, f"{workdir}/a").collect()}
    assert set(rows) == {"one.jpg", "two.JPG"}
    assert rows["one.jpg"].make == "Acme" and rows["one.jpg"].size == len(data)
    assert rows["two.JPG"].make is None
    limited = read_photo_metadata(spark, f"{workdir}/a", limit=1).collect()
    assert len(limited) == 1


def test_frame_size_after_a_long_comment(spark, workdir):
    # Made-up file: five full comment segments, then the frame header of a 30 x 20 picture.
    comment = b"\xff\xfe\xff\xff" + b"c" * 65533
    frame = b"\xff\xc0\x00\x0b\x08\x00\x14\x00\x1e\x01\x01\x11\x00"
    with open(f"{workdir}/late.jpg", "wb") as fh:
        fh.write(b"\xff\xd8" + 5 * comment + frame + b"\xff\xda\x00\x02")
    row = read_photo_metadata(spark, workdir).first()
    assert (row.width, row.height) == (30, 20)


def test_no_list_of_all_photos_is_held_in_one_place(spark, workdir):
    for i in range(60):
        os.makedirs(f"{workdir}/{i % 5}/{i % 3}", exist_ok=True)
        with open(f"{workdir}/{i % 5}/{i % 3}/{i}.jpg", "wb") as fh:
            fh.write(_tiny_jpeg(b"Acme"))
    found = read_photo_metadata(spark, workdir)
    assert len({r.path for r in found.collect()}) == 60
    assert len(found.inputFiles()) < 60
