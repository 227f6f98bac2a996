"""Restaurant chain pipeline: daily venue reports, JSON menus, four normalised tables, and bill and location reports."""
