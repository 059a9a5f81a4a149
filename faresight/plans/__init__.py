"""Models and reports composed from the operators, plus the runnable jobs."""
