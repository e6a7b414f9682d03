"""DataFrame transformations that turn raw price bars into training datasets."""
