"""Service reports that supplement the Gold table. Inputs are normalised requests unless noted."""
