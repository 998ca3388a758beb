SELECT * FROM ego_nodes
