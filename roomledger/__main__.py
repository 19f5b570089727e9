from roomledger.cli import main

raise SystemExit(main())
