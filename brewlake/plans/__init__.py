"""Jobs that write to a lake. Each job commits once and is safe to rerun or resume."""
