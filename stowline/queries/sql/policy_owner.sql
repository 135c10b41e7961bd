SELECT oid, well_formed, owner FROM owned_objects
