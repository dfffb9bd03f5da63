"""Text captures of a feed: both line ends, empty lines inside frames, and files cut anywhere between frames."""

from __future__ import annotations

import pytest

from changelens.sources.sse import read_capture_text

# Made up for the test.
FRAMES = ["event: message\ndata: {}", "data: a\r\ndata: b", ": keepalive", "data: é|漢"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("files", [1, 2, 4])
def test_frames_survive_text_files(spark, tmp_path, end, files):
    for i in range(files):
        part = FRAMES[i * len(FRAMES) // files : (i + 1) * len(FRAMES) // files]
        text = "".join(frame.replace("\r\n", "\n").replace("\n", end) + end * 2 for frame in part)
        (tmp_path / f"capture-{i}.txt").write_bytes(text.encode())
    found = [r.frame for r in read_capture_text(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(frame.replace("\r\n", "\n") for frame in FRAMES)


def test_line_ends_may_be_mixed(spark, tmp_path):
    (tmp_path / "capture.txt").write_bytes(b"data: 1\r\n\ndata: 2\n\r\n\r\n\n\ndata: 3\r\r\ndata: 4\n\n")
    assert sorted(r.frame for r in read_capture_text(spark, str(tmp_path)).collect()) == ["data: 1", "data: 2", "data: 3\r\ndata: 4"]
    (tmp_path / "capture.txt").write_bytes(b"")
    assert read_capture_text(spark, str(tmp_path)).count() == 0
