"""Jobs that write or check stored data: landing, loading, validating, publishing and exporting."""
