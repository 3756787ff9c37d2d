"""Pipeline stages that transform the source tables into clean histories. `fleet.Fleet` wires them together."""
