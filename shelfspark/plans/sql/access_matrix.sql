SELECT u.username,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'home') AS home,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'home_v2') AS home_v2,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'search') AS search,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'inserir_dados') AS inserir_dados,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'dashboard_divisao') AS dashboard_divisao,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'dashboard_divisao_v2') AS dashboard_divisao_v2,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'pesquisar_divisao') AS pesquisar_divisao,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'editar_registro') AS editar_registro,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'upload') AS upload,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'editar') AS editar,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'insights') AS insights,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'permissions') AS permissions,
       EXISTS (SELECT 1 FROM page_grants g WHERE g.username = u.username AND g.page = 'audit') AS audit,
       EXISTS (SELECT 1 FROM division_grants g WHERE g.username = u.username AND g.division = 'DIJUD') AS div_dijud,
       EXISTS (SELECT 1 FROM division_grants g WHERE g.username = u.username AND g.division = 'DIPEX') AS div_dipex,
       EXISTS (SELECT 1 FROM division_grants g WHERE g.username = u.username AND g.division = 'DIDOP') AS div_didop,
       EXISTS (SELECT 1 FROM division_grants g WHERE g.username = u.username AND g.division = 'DIDOC') AS div_didoc,
       EXISTS (SELECT 1 FROM division_grants g WHERE g.username = u.username AND g.division = 'DIDAS') AS div_didas
FROM users u
