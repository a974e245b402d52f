"""DataFrame-to-DataFrame operators of the staffing pipeline and its reports."""
