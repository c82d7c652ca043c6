"""Jobs that assemble operators into stored tables and runnable results."""
