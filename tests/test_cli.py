import os
import subprocess
import sys


def test_command_line_runs_a_job(scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "recaudo", "marks_extract", "--data", base, "--out", scratch,
                          "--as-of", "2026-01-31T08:05"],
                         cwd=root, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert any(name.endswith(".csv") for name in os.listdir(f"{scratch}/marks_extract_20260131_0805"))
