"""Timesheets and payroll: staff and rate changes with their history, work logs, project closings and salaries."""
