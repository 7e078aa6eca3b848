from tests.conftest import scratch_dir, spark
