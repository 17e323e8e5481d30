"""DataFrame -> DataFrame operators of the loss monitor and its reports."""
