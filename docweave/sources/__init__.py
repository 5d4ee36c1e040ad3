"""Sources and sinks: tables, record files and document stores."""
